"""HTML table extraction and the income scraper on a short hand-written page."""

from __future__ import annotations

from civicmart.plans.income import repair_income_staging, scrape_income_tables, stack_income_levels

FILLER = "<td>f</td><td>f</td><td>f</td>"


def _row(first, second=""):
    return f"<tr><td>{first}</td><td>{second}</td>{FILLER}</tr>"


PAGE = (
    "<html><body><p>intro</p><table>"
    "<tr><th>Rank</th><th>Area</th></tr>"
    + _row("Rank / Location", "All Households")
    + _row("Citywide")
    + _row("Boroughs")
    + _row("Bronx", "<b>$40,000</b>")
    + _row("Queens&nbsp;", "\n   $70,000 ")
    + _row("Districts")
    + _row("Astoria (Q01)", "$80,000")
    + _row("Elmhurst/Corona (Q04)", "$55,000")
    + _row("Sunnyside/Woodside (Q02)", "$75,000")
    + _row("Ridgewood/Glendale (Q05)", "$78,000")
    + _row("Concourse/Highbridge East (B04)", "$30,000")
    + _row("Zip Codes")
    + _row("Zip Code 00501", "N/A")
    + _row("Zip Code 11104", "$72,500")
    + "<tr><td>Zip Code 11368</td><td>$56,000</td><td></td></tr>"
    + "</table><table><tr><td>second</td></tr></table></body></html>"
)
SECTIONS = {"borough": (4, 6), "district": (7, 12), "zipcode": (13, None)}


def _pages(spark):
    rows = [(1, "http://example.invalid/a", PAGE), (1, "http://example.invalid/a", PAGE),
            (2, "http://example.invalid/b", "<html><body>no table here</body></html>")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_scrape_cleans_districts_and_adds_aliases(spark):
    out = scrape_income_tables(_pages(spark), sections=SECTIONS).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.geo_level, []).append(r.location)
    assert by_level["borough"] == ["Bronx", "Queens"]
    assert sorted(by_level["district"]) == sorted(
        ["ASTORIA", "ELMHURST", "CORONA", "Sunnyside", "WOODSIDE", "RIDGEWOOD", "CONCOURSE/HIGHBRIDGE EAST"])
    assert by_level["zipcode"] == ["00501", "11104", "11368"]
    short = [r for r in out if r.location == "11368"][0]
    assert short.families == "" and short.families_with_children is None


def test_stack_keeps_district_labels_unrecoded(spark):
    out = stack_income_levels(_pages(spark), sections=SECTIONS).collect()
    assert [r.location for r in out if r.geo_level == "district"] == [
        "Astoria", "Elmhurst/Corona", "Sunnyside/Woodside", "Ridgewood/Glendale", "Concourse/Highbridge East"]


def test_repair_staging_removes_only_header_rows(spark):
    header = ("location", "all_households", "families", "families_with_children", "families_without_children")
    rows = [("districts.csv",) + header, ("districts.csv",) + header, ("districts.csv", "A", "$1", "", None, ""),
            ("districts.csv", "location", "x", "families", "families_with_children", "families_without_children"),
            ("other.csv", "B", "$2", "", "", "")]
    df = spark.createDataFrame(rows, "source_file string, col0 string, col1 string, col2 string, col3 string, col4 string")
    once = repair_income_staging(df)
    twice = repair_income_staging(once.select("level", *[once[c].alias(f"col{i}") for i, c in enumerate(header)])
                                  .withColumnRenamed("level", "source_file").selectExpr("concat(source_file, 's') as source_file", "col0", "col1", "col2", "col3", "col4"))
    assert once.count() == 2 and twice.count() == 2
    assert {r.location for r in once.collect()} == {"A", "location"}
