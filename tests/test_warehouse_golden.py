"""A small hand-built history whose warehouse is known row by row.

The rows cover: an exact duplicate, an open request, a blank city and ZIP, a closing time
before the creation time, one agency code with two names, a district and a ZIP without an
income row, a code longer than five letters, a missing creation date, a junk closing date,
lower-case and title-case names, and leading zeros.
"""

from __future__ import annotations

import pytest

from civicmart.plans import reports
from civicmart.plans.warehouse import build_warehouse
from civicmart.schemas import REQUEST_COLUMNS

DESC = "x" * 250

# (unique_key, created, closed, agency, agency_name, borough, city, zip)
REQUESTS = [
    ("101", "2021-01-02T10:00:00.000", "2021-01-02T10:02:30.000", "NYPD", "Police", "QUEENS", "SUNNYSIDE", "11104"),
    ("101", "2021-01-02T10:00:00.000", "2021-01-02T10:02:30.000", "NYPD", "Police", "QUEENS", "SUNNYSIDE", "11104"),
    ("102", "2021-01-03T00:00:00.000", None, "DOT", "Transport", "QUEENS", "CORONA", "11368"),
    ("103", "2021-01-03T08:00:00.000", "2021-01-03T07:59:00.000", "DOT", "Transport", "Unspecified", "", None),
    ("104", "2021-03-14T01:30:00.000", "2021-03-14T03:30:00.000", "DOE", "School A", "BRONX", "GLENDALE", "99999"),
    ("105", "2021-03-14T09:00:00.000", "2021-03-14T09:00:29.000", "DOE", "School B", "BRONX", "CONCOURSE/HIGHBRIDGE EAST", "00501"),
    ("106", None, "2021-03-15T00:00:00.000", "", "", "BRONX", "ASTORIA", "11104"),
    ("99", "2021-03-14T12:00:00.000", "junk", "LONGCODE", "Long Code", "bronx", "Astoria", "11104"),
]

HEADER = ("location", "all_households", "families", "families_with_children", "families_without_children")
STAGING = (
    [("boroughs_median_income.csv",) + HEADER]
    + [("boroughs_median_income.csv", loc, inc, "", "", "") for loc, inc in [("Bronx", "$40,000"), ("Queens", "$70,000")]]
    + [("districts_median_income.csv",) + HEADER]
    + [("districts_median_income.csv", loc, inc, "", "", "") for loc, inc in [
        ("ASTORIA", "$80,000"), ("ELMHURST", "$55,000"), ("CORONA", "$55,000"), ("Sunnyside", "$75,000"),
        ("WOODSIDE", "$75,000"), ("RIDGEWOOD", "$78,000"), ("CONCOURSE/HIGHBRIDGE EAST", "$30,000")]]
    + [("zipcodes_median_income.csv",) + HEADER]
    + [("zipcodes_median_income.csv", z, inc, "", "", "") for z, inc in [("00501", "N/A"), ("11104", "$72,500"), ("11368", "$56,000")]]
)


@pytest.fixture(scope="module")
def warehouse(spark):
    rows = []
    for k, cr, cl, ag, an, bo, ci, zp in REQUESTS:
        rec = dict.fromkeys(REQUEST_COLUMNS)
        rec.update(unique_key=k, created_date=cr, closed_date=cl, agency=ag, agency_name=an, borough=bo, city=ci,
                   incident_zip=zp, complaint_type="Noise", descriptor="Loud", resolution_description=DESC,
                   latitude="40.7", longitude="-73.9")
        rows.append(tuple(rec[c] for c in REQUEST_COLUMNS))
    requests = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUEST_COLUMNS))
    staging = spark.createDataFrame(STAGING, "source_file string, col0 string, col1 string, col2 string, col3 string, col4 string")
    return build_warehouse(requests, staging)


def test_income_dimensions(warehouse):
    assert [tuple(r) for r in warehouse["dim_income_borough"].orderBy("borough_id").collect()] == [
        (1, "Bronx", "$40,000"), (2, "Queens", "$70,000")]
    names = [r.district_name for r in warehouse["dim_income_district"].orderBy("district_id").collect()]
    assert names == ["ASTORIA", "CONCOURSE/HIGHBRIDGE", "CORONA", "ELMHURST", "RIDGEWOOD", "Sunnyside", "WOODSIDE"]
    assert [r.zipcode for r in warehouse["dim_income_zipcode"].orderBy("zipcode_id").collect()] == ["00501", "11104", "11368"]


def test_dim_agency(warehouse):
    got = [tuple(r) for r in warehouse["dim_agency"].orderBy("agency_id").collect()]
    assert got == [(1, "", ""), (2, "DOE", "School A"), (3, "DOE", "School B"), (4, "DOT", "Transport"),
                   (5, "LONGC", "Long Code"), (6, "NYPD", "Police")]


def test_dim_date(warehouse):
    got = [tuple(r) for r in warehouse["dim_date"].orderBy("date_id").collect()]
    assert got == [
        (1, None, None, None, None, None, None, None),
        (2, "2021-01-02", 2021, 1, 2, 1, 5, 0),
        (3, "2021-01-03", 2021, 1, 3, 1, 6, 1),
        (4, "2021-03-14", 2021, 3, 14, 1, 6, 11),
    ]


def test_dim_incident(warehouse):
    rows = warehouse["dim_incident"].orderBy("incident_id").collect()
    assert [r.incident_id for r in rows] == [99, 101, 102, 103, 104, 105, 106]
    assert all(len(r.description) == 200 for r in rows)


def test_fact_table(warehouse):
    got = [tuple(r) for r in warehouse["fact_table"].orderBy("case_key").collect()]
    assert got == [
        (1, 99, None, 1, 1, 2, 4, None),
        (2, 101, 6, 2, 6, 2, 2, 3),
        (3, 102, 4, 2, 3, 3, 3, -1),
        (4, 103, 4, None, -1, -1, 3, -1),
        (5, 104, 2, 1, None, None, 4, 120),
        (6, 104, 3, 1, None, None, 4, 120),
        (7, 105, 2, 1, None, 1, 4, 0),
        (8, 105, 3, 1, None, 1, 4, 0),
        (9, 106, -1, 1, 1, 2, -1, None),
    ]


def test_incidents_by_borough_counts_each_incident_once(warehouse):
    got = {r.borough_key: (r.incidents, r.fact_rows) for r in reports.incidents_by_location(warehouse, "borough").collect()}
    assert got == {1: (4, 6), 2: (2, 2), -1: (0, 0), None: (1, 1)}


def test_service_by_borough_income(warehouse):
    got = {r.borough_key: (r.requests, r.closed_requests, r.mean_minutes) for r in reports.service_by_income(warehouse, "borough").collect()}
    # Bronx: 99 (unknown minutes), 104 (120), 105 (0), 106 (unknown); Queens: 101 (3), 102 (open).
    assert got == {1: (4, 2, 60.0), 2: (2, 1, 3.0)}


def test_fact_key_coverage_adds_up(warehouse):
    for r in reports.fact_key_coverage(warehouse).collect():
        assert r.matched + r.sentinel + r.unmatched + r.orphan == r.total == 9
        assert r.orphan == 0


def test_agency_fanout(warehouse):
    rows = [tuple(r) for r in reports.agency_fanout_report(warehouse).collect()]
    assert rows == [("DOE", 2, ["School A", "School B"], 4, 2)]
