"""Restartable streams, versioned publishing, idempotent ingest and merge, CSV round trips."""

from __future__ import annotations

import datetime
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civicmart.plans import current_table
from civicmart.plans.requests import current_requests
from civicmart.plans.warehouse import build_warehouse, create_warehouse, publish_warehouse, read_pointer, read_published
from civicmart.schemas import REQUEST_COLUMNS


def _scratch():
    return tempfile.mkdtemp(prefix="civicmart-test-")


@pytest.fixture(scope="module")
def landing(spark, odd):
    """The odd batches split into three landing files by batch_id."""
    b = spark.read.parquet(os.path.join(odd, "request_batches.parquet"))
    ids = sorted(r.batch_id for r in b.select("batch_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    parts = [b.filter(F.col("batch_id") < cut1), b.filter((F.col("batch_id") >= cut1) & (F.col("batch_id") < cut2)),
             b.filter(F.col("batch_id") >= cut2)]
    return b, parts


def test_failed_publish_keeps_previous_version(spark, sf001):
    reqs = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    staging = spark.read.parquet(os.path.join(sf001, "income_staging.parquet"))
    root = _scratch()
    wh = build_warehouse(reqs, staging)
    first = publish_warehouse(spark, wh, root)
    broken = {"boom": reqs.select(F.raise_error(F.lit("disk full")).alias("x"))}
    with pytest.raises(Exception):
        publish_warehouse(spark, wh, root, extra=broken)
    assert read_pointer(spark, root)["folder"] == first
    again = read_published(spark, root)
    assert again["fact_table"].count() == wh["fact_table"].count()
    # Rebuilding on the same input gives identical tables, ids included.
    second = build_warehouse(reqs, staging)
    assert second["fact_table"].exceptAll(again["fact_table"]).count() == 0
    assert second["dim_agency"].exceptAll(again["dim_agency"]).count() == 0


def test_dense_case_key(spark, sf001):
    reqs = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    staging = spark.read.parquet(os.path.join(sf001, "income_staging.parquet"))
    fact = build_warehouse(reqs, staging)["fact_table"]
    agg = fact.agg(F.min("case_key"), F.max("case_key"), F.count("*"), F.count_distinct("case_key")).collect()[0]
    assert agg[0] == 1 and agg[1] == agg[2] == agg[3]


def test_merge_rewrites_only_buckets_that_change(spark):
    """Made-up requests: one gets a later version, one an older one, and one number is new."""
    def rows(*values):
        rows = [{**dict.fromkeys(REQUEST_COLUMNS), "unique_key": k, "closed_date": c, "batch_id": 5, "fetched_at": datetime.datetime(2022, 10, d), "element_index": 0} for k, c, d in values]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUEST_COLUMNS) + ", batch_id bigint, fetched_at timestamp_ntz, element_index int")

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    path = os.path.join(_scratch(), "table")
    current_table.create(rows(*[(str(k), "2022-01-05", 1) for k in range(200)]), path, buckets=16)
    before = files()
    landed = rows(("7", "2022-02-01", 3), ("8", "2021-12-31", 3), ("new", None, 3), (None, "2022-02-01", 3), ("", None, 3))
    got = {r.unique_key: (r.closed_date, r.origin) for r in current_table.merge(spark, path, landed, buckets=16).collect()}
    expected = {str(k): ("2022-01-05", "history") for k in range(200)} | {"7": ("2022-02-01", "batch"), "new": (None, "batch")}
    assert got == expected
    after = files()
    assert 1 <= len({os.path.dirname(f) for f in before - after}) <= 2
    # The same records again, and an earlier delivery of an equal version, change no file.
    current_table.merge(spark, path, landed.union(rows(("7", "2022-02-01", 2))), buckets=16)
    assert files() == after


def test_half_written_pointer_keeps_previous_version(spark, monkeypatch):
    root = _scratch()
    first = create_warehouse(spark, root)

    def fail(record):
        raise OSError("made-up failure while the pointer is written")

    with monkeypatch.context() as patched:
        patched.setattr("civicmart.plans.warehouse.json", SimpleNamespace(dumps=fail))
        with pytest.raises(OSError):
            create_warehouse(spark, root)
    assert read_pointer(spark, root)["folder"] == first
    assert create_warehouse(spark, root) == read_pointer(spark, root)["folder"] != first


def test_create_warehouse_publishes_empty_fixed_schemas(spark):
    from civicmart.schemas import WAREHOUSE_SCHEMAS

    root = _scratch()
    create_warehouse(spark, root)
    wh = read_published(spark, root)
    for name, schema in WAREHOUSE_SCHEMAS.items():
        assert wh[name].count() == 0
        assert [f.name for f in wh[name].schema.fields] == [f.name for f in schema.fields]
