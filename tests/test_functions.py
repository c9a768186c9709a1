"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicmart.functions import (
    borough_norm,
    drop_suffix,
    fold_key,
    is_blank,
    keep_suffix,
    minutes_between,
    parse_money,
    parse_ts,
    reads_as_long,
    recode,
    sunday_week,
    week_start,
    weekday,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sunday_week(spark):
    days = ["2020-02-29", "2021-01-01", "2021-08-15", "2023-12-31", "2024-01-01"]
    got = _one(spark, days, lambda c: sunday_week(F.to_date(c)))
    assert got == [8, 0, 33, 53, 0]


def test_weekday_and_week_start(spark):
    got = _one(spark, ["2021-01-02", "2021-01-03", "2021-01-04"], lambda c: weekday(F.to_date(c)))
    assert got == [5, 6, 0]
    got = _one(spark, ["2021-01-02", "2021-01-03"], lambda c: week_start(F.to_date(c)))
    assert got == [dt.date(2020, 12, 27), dt.date(2021, 1, 3)]


def test_minutes_round_half_away_from_zero(spark):
    secs = [29, 30, 90, 150, -30, -150, 0]
    df = spark.createDataFrame([(s,) for s in secs], "s int").select(
        F.lit("2021-01-01 12:00:00").try_cast("timestamp_ntz").alias("a"), "s"
    )
    df = df.select(minutes_between(F.col("a"), F.col("a") + F.make_interval(secs=F.col("s"))).alias("m"))
    assert [r.m for r in df.collect()] == [0, 1, 2, 3, -1, -3, 0]


def test_minutes_use_whole_seconds(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00.9", "2021-01-01 00:00:30.1")], "a string, b string")
    got = df.select(minutes_between(parse_ts("a"), parse_ts("b"))).collect()[0][0]
    assert got == 0


def test_parse_ts_lenient_and_strict(spark):
    values = ["", "2021-02-30T00:00:00.000", "0000-00-00", "created_date", None, "junk",
              "2021-01-02T10:00:00.000", "2021-01-02 10:00:00", "2021-01-02", "2021", " 2021-01-02"]
    got = _one(spark, values, parse_ts)
    assert got[:6] == [None] * 6
    assert got[6] == dt.datetime(2021, 1, 2, 10, 0)
    assert got[7] == dt.datetime(2021, 1, 2, 10, 0)
    assert got[8] == dt.datetime(2021, 1, 2)
    assert got[9] is None and got[10] is None
    assert _one(spark, ["2021-01-02"], lambda c: parse_ts(c, date_alone=False)) == [None]


def test_blank_and_keys(spark):
    assert _one(spark, [None, "", " ", "a"], is_blank) == [True, True, False, False]
    got = _one(spark, [" 12 ", "12.0", "0", "+5", "-7", "N/A", "", None, "99999999999999999999"], reads_as_long)
    assert got == [12, None, 0, 5, -7, None, None, None, None]


def test_suffixes_and_recode(spark):
    assert _one(spark, ["abc", "Astoria (Q01)", None], lambda c: drop_suffix(c, 6)) == ["", "Astoria", None]
    assert _one(spark, ["Zip Code 10451", "123", None], lambda c: keep_suffix(c, 5)) == ["10451", "123", None]
    mapping = {"ELMHURST/CORONA": "ELMHURST"}
    assert _one(spark, ["ELMHURST/CORONA", "ELMHURST/CORONA EAST", None], lambda c: recode(c, mapping)) == [
        "ELMHURST", "ELMHURST/CORONA EAST", None]


def test_parse_money(spark):
    got = _one(spark, ["$72,500", "N/A", "$250,000+", "", None, "$1,234.5"], parse_money)
    assert got == [Decimal("72500.00"), None, None, None, None, Decimal("1234.50")]


def test_fold_key_ignores_case_and_accents_not_trailing_spaces(spark):
    got = _one(spark, ["é", "E", "a ", "a", "Rosière", "ROSIERE", None], fold_key)
    assert got[0] == got[1]
    assert got[2] != got[3]
    assert got[4] == got[5]
    assert got[6] is None


def test_borough_norm(spark):
    assert _one(spark, [" Bronx ", "", None, "QUEENS"], borough_norm) == ["BRONX", None, None, "QUEENS"]


def test_seconds_do_not_depend_on_the_session_zone(spark):
    from civicmart.functions.time import whole_seconds

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 02:10:00' a, TIMESTAMP_NTZ'2021-03-14 04:10:00.9' b")
            assert tuple(row.select(whole_seconds("a", "b"), whole_seconds("b", "a")).first()) == (7200, -7200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
