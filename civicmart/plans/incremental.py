"""Incremental warehouse refresh.

A full refresh also publishes a compact state beside the seven tables:

* `fact_base`: the history reduced to what the fact depends on: request number, the
  folded lookup keys and blank flags of agency, borough, city and ZIP, the creation day,
  and the latest-closed (closing time, minutes) pair per such tuple;
* `agency_pairs`: the distinct (agency, agency_name) pairs;
* `incident_latest`: each integer request number's latest-closed version.

Each state table is an associative reduction, so newly landed records merge into it with
one union and regrouping, without reading the history again. The dimensions and the fact
are then rebuilt from the state: every id equals what a full rebuild over history plus
records gives, including ids that shift when new names sort between old ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import fold_key, is_blank, minutes_between, parse_ts, reads_as_long
from civicmart.operators.lookup import lookup_folded
from civicmart.operators.members import distinct_folded
from civicmart.plans import warehouse as wh
from civicmart.schemas import AGENCY_CODE_WIDTH, REQUEST_COLUMNS, TEXT_WIDTH
from civicmart.session import written

STATE_TABLES = ["fact_base", "agency_pairs", "incident_latest"]
_LOOKUPS = [("agency", "agency"), ("borough", "borough"), ("city", "district"), ("incident_zip", "zipcode")]
_BASE_KEYS = ["incident_key", "_day"] + [c for src, name in _LOOKUPS for c in (f"_fk_{name}", f"_blank_{name}")]


def fact_base(requests: DataFrame) -> DataFrame:
    created = parse_ts("created_date")
    closed = parse_ts("closed_date")
    cols = [
        F.when(is_blank("unique_key"), F.lit(-1).cast("bigint")).otherwise(reads_as_long("unique_key")).alias("incident_key"),
        F.to_date(created).alias("_day"),
    ]
    for src, name in _LOOKUPS:
        cols.append(F.when(is_blank(src), F.lit(None).cast("string")).otherwise(fold_key(F.col(src))).alias(f"_fk_{name}"))
        cols.append(is_blank(src).alias(f"_blank_{name}"))
    best = F.struct(
        closed.alias("_closed"),
        F.when(is_blank("closed_date"), F.lit(-1).cast("bigint")).otherwise(minutes_between(created, closed)).alias("_minutes"),
    )
    return requests.select(*cols, best.alias("_best")).groupBy(*_BASE_KEYS).agg(F.max("_best").alias("_best"))


def _materialize(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store each state table once: it is read by several dimensions, the fact and its own write."""
    return {k: written(v) for k, v in state.items()}


def build_state(requests: DataFrame) -> dict[str, DataFrame]:
    return _materialize({
        "fact_base": fact_base(requests),
        "agency_pairs": requests.select("agency", "agency_name").distinct(),
        "incident_latest": wh.latest_incidents(requests),
    })


def merge_state(state: dict[str, DataFrame], records: DataFrame) -> dict[str, DataFrame]:
    """Fold newly landed records (the 20 request columns) into the state."""
    new = build_state(records)
    return _materialize({
        "fact_base": state["fact_base"].unionByName(new["fact_base"]).groupBy(*_BASE_KEYS).agg(F.max("_best").alias("_best")),
        "agency_pairs": state["agency_pairs"].unionByName(new["agency_pairs"]).distinct(),
        "incident_latest": state["incident_latest"].unionByName(new["incident_latest"]).groupBy("incident_id").agg(
            F.max("_b").alias("_b")
        ),
    })


def warehouse_from_state(state: dict[str, DataFrame], staging: DataFrame) -> wh.Warehouse:
    base = state["fact_base"]
    pairs = distinct_folded(state["agency_pairs"], ["agency", "agency_name"])
    dim_agency = wh.number_small(
        pairs.select(F.substring("agency", 1, AGENCY_CODE_WIDTH).alias("agency_code"), F.substring("agency_name", 1, TEXT_WIDTH).alias("agency_name")),
        "agency_id",
        [F.asc_nulls_first(F.upper("agency_code")), F.asc_nulls_first("agency_code"), F.asc_nulls_first("agency_name")],
    ).select("agency_id", "agency_code", "agency_name")
    dims = {
        "dim_date": wh.dim_date_from_days(base.select(F.col("_day").alias("_d"))).cache(),
        "dim_agency": dim_agency.cache(),
        "dim_incident": wh.dim_incident_from_latest(state["incident_latest"]),
        "dim_income_borough": wh.dim_income_borough(staging).cache(),
        "dim_income_district": wh.dim_income_district(staging).cache(),
        "dim_income_zipcode": wh.dim_income_zipcode(staging).cache(),
    }
    targets = {
        "agency": ("dim_agency", "agency_code", "agency_id", "agency_key"),
        "borough": ("dim_income_borough", "borough_name", "borough_id", "borough_key"),
        "district": ("dim_income_district", "district_name", "district_id", "district_key"),
        "zipcode": ("dim_income_zipcode", "zipcode", "zipcode_id", "zipcode_key"),
    }
    rows = base
    for _, name in _LOOKUPS:
        dim_name, dim_col, dim_id, out = targets[name]
        rows = lookup_folded(rows, f"_fk_{name}", f"_blank_{name}", dims[dim_name], dim_col, dim_id, out)
    dates = (
        dims["dim_date"].filter(F.col("date_string").isNotNull()).select(F.to_date("date_string").alias("_day"), F.col("date_id").alias("_date_id"))
    )
    rows = rows.join(dates, "_day", "left").withColumn(
        "date_key", F.when(F.col("_day").isNull(), F.lit(-1).cast("bigint")).otherwise(F.col("_date_id"))
    )
    keyed = rows.select("incident_key", "agency_key", "borough_key", "district_key", "zipcode_key", "date_key",
                        F.col("_best._closed").alias("_closed"), F.col("_best._minutes").alias("_minutes"))
    tables = dict(dims)
    tables["fact_table"] = wh.number_fact(keyed)
    return wh.Warehouse(tables)


def _state_tables(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {f"_state_{k}": v for k, v in state.items()}


def read_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    record = wh.read_pointer(spark, root)
    if record is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return {k: spark.read.parquet(os.path.join(record["folder"], f"_state_{k}")) for k in STATE_TABLES}


def full_refresh_with_state(spark: SparkSession, requests: DataFrame, staging: DataFrame, root: str) -> str:
    """Rebuild from the whole history and publish the tables together with the state."""
    state = build_state(requests)
    return wh.publish_warehouse(spark, warehouse_from_state(state, staging), root, extra=_state_tables(state))


def incremental_refresh(spark: SparkSession, root: str, records: DataFrame, staging: DataFrame) -> str:
    """Merge newly landed records into the published state and publish all seven tables and
    the new state as the next version; the previous version stays readable until then."""
    records = written(records.select(*REQUEST_COLUMNS))  # read for each state table
    state = merge_state(read_state(spark, root), records)
    return wh.publish_warehouse(spark, warehouse_from_state(state, staging), root, extra=_state_tables(state))

