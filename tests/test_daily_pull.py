"""The daily pull, the flat table and the place jobs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import random
import urllib.parse
import urllib.request

from pyspark.sql import functions as F

from civicmart.plans.daily_pull import pull
from civicmart.plans.requests import current_requests
from civicmart.plans.warehouse import build_warehouse, column_report, conform, publish_warehouse, read_published
from civicmart.schemas import REQUEST_COLUMNS, STAGING_SCHEMA, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from civicmart.sources import api


def _requests(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in REQUEST_COLUMNS))


def test_each_run_delivers_its_window_and_repeats_replace_only_their_own(spark, tmp_path):
    created = ["2022-03-12T00:00:00.000", "2022-03-12T00:00:00.001", "2022-03-13", "2022-03-13T02:30:00", "2022-03-14 00:00:00", "2022-03-15T00:00:01", "2022-02-30", None, "2022-03-11T23:59:59"]
    source = _requests(spark, [{"unique_key": str(i), "created_date": c} for i, c in enumerate(created)])
    first, last, history = dt.datetime(2022, 3, 14), dt.datetime(2022, 3, 16), str(tmp_path / "history")
    rows = lambda df: sorted((r.run_at.day, r.window_start, r.window_end, r.unique_key) for r in df.collect())
    day = lambda d: dt.datetime(2022, 3, d)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks change on 13 March
    try:
        got = rows(pull(source, first, last, history))
        expected = [(14, day(12), day(13), k) for k in "012"] + [(15, day(13), day(14), k) for k in "234"] + [(16, day(14), day(15), "4")]
        assert got == expected
        assert rows(pull(source, first, last, history)) == expected
        again = pull(source.filter("unique_key != '3'"), dt.datetime(2022, 3, 15), dt.datetime(2022, 3, 15), history)
        assert rows(again) == [r for r in expected if r[3] != "3"]
        assert rows(pull(source.limit(0), last, last, history)) == [r for r in expected if r[3] != "3" and r[0] != 16]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_pager_asks_for_whole_slices_until_a_short_page(monkeypatch):
    """The service is a function here, which answers as the real one does."""
    held = [{"unique_key": str(i), "created_date": f"2022-01-01T00:00:0{i}"} for i in range(5)]
    asked = []

    def answer(request, timeout):
        query = {k: v[0] for k, v in urllib.parse.parse_qs(urllib.parse.urlparse(request.full_url).query).items()}
        asked.append((query["$where"], request.get_header("X-app-token"), timeout))
        start = int(query["$offset"])
        return io.BytesIO(json.dumps(held[start : start + int(query["$limit"])]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    pager = api._HttpPager({"base_url": "https://service.invalid/", "dataset": "d", "page_size": "2", "token": "made-up"})
    pages = list(pager.pages("2022-01-01T00:00:00", "2022-01-02T00:00:00"))
    assert [r["unique_key"] for page in pages for r in page] == list("01234")
    assert asked == [("created_date >= '2022-01-01T00:00:00' AND created_date < '2022-01-02T00:00:00'", "made-up", 150.0)] * 3


def test_file_pages_come_day_by_day_in_order(tmp_path):
    """A later day is not read before the pages of the earlier ones are taken."""
    for day, keys in (("2022-01-01", "31"), ("2022-01-02", "2")):
        folder = tmp_path / "d" / f"day={day}"
        folder.mkdir(parents=True)
        (folder / "a.json").write_text("".join(json.dumps({"unique_key": k, "created_date": f"{day}T00:00:00"}) + "\n" for k in keys))
    pages = api._FilePager({"base_url": f"file://{tmp_path}", "dataset": "d", "page_size": "5"}).pages("2022-01-01T00:00:00", "2022-01-03T00:00:00")
    assert [r["unique_key"] for r in next(pages)] == ["1", "3"]
    (tmp_path / "d" / "day=2022-01-02" / "a.json").write_text(json.dumps({"unique_key": "4", "created_date": "2022-01-02T00:00:00"}))
    assert [[r["unique_key"] for r in page] for page in pages] == [["4"]]


def test_published_tables_have_the_declared_form_whatever_arrives(spark, odd, tmp_path):
    wh = build_warehouse(spark.read.parquet(f"{odd}/service_requests.parquet").limit(200), spark.createDataFrame([], STAGING_SCHEMA))
    wrong = wh["dim_agency"].select(F.lit(7).alias("more"), F.repeat(F.coalesce("agency_name", F.lit("é")), F.lit(90)).alias("agency_name"), F.lit(123456789).alias("agency_code"), F.col("agency_id").cast("string"))
    wh.tables["dim_agency"] = wrong
    wh.tables["dim_date"] = wh["dim_date"].withColumn("date_year", F.lit("next"))
    publish_warehouse(spark, wh, str(tmp_path))
    published = read_published(spark, str(tmp_path))
    for name in WAREHOUSE_TABLES:
        assert [(f.name, f.dataType) for f in published[name].schema.fields] == [(f.name, f.dataType) for f in WAREHOUSE_SCHEMAS[name].fields]
    report = {(r.table_name, r.column_name): r for r in column_report(published).collect()}
    assert len(report) == sum(len(s.fields) for s in WAREHOUSE_SCHEMAS.values())
    agencies, days = wrong.count(), wh["dim_date"].count()
    assert tuple(report["dim_agency", "agency_code"])[1:] == (2, "agency_code", "string", 5, 0, 5)
    assert tuple(report["dim_agency", "agency_name"])[3:5] == ("string", 200) and report["dim_agency", "agency_name"].longest <= 200
    assert tuple(report["dim_agency", "agency_id"])[3:] == ("bigint", None, 0, None) and agencies > 0
    assert report["dim_date", "date_year"].nulls == days
    assert conform(wrong, "dim_agency").columns == ["agency_id", "agency_code", "agency_name"]


def _income_page(page_id: int, year: int, listed: dict[str, str]):
    """A made-up ranking page with ZIP codes only."""
    rows = ["<tr><td>-</td></tr>"] * 70 + [f"<tr><td>Zip Code {z}</td><td>{money}</td></tr>" for z, money in listed.items()]
    return page_id, "", dt.datetime(year, 6, 1), f"<table>{''.join(rows)}</table>"
