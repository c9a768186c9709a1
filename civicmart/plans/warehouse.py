"""The star-schema warehouse: six dimensions and a time-to-close fact table.

Dimensions are small (bounded by days, agencies and areas), except dim_incident, which has
one row per request number. The fact table looks up the four text dimensions and the date
dimension with broadcast joins on folded keys, takes incident_key straight from the request
number, groups to one row per six-key tuple with a partial aggregation, and numbers its
rows densely without a single-partition sort.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from civicmart.functions import (
    cut,
    is_blank,
    minutes_between,
    parse_ts,
    reads_as_long,
    sunday_week,
    weekday,
)
from civicmart.operators.ids import number_dense, number_small
from civicmart.operators.lookup import lookup_ids
from civicmart.operators.members import distinct_folded
from civicmart.plans.income import repair_income_staging
from civicmart.schemas import (
    AGENCY_CODE_WIDTH,
    FACT_KEYS,
    NAME_WIDTH,
    REQUEST_COLUMNS,
    TEXT_WIDTH,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
    WAREHOUSE_WIDTHS,
)


def _nf(c: str):
    return F.asc_nulls_first(c)


def dim_date(requests: DataFrame) -> DataFrame:
    """One row per observed creation day, plus a row of NULLs when some creation date does not parse."""
    return dim_date_from_days(requests.select(F.to_date(parse_ts("created_date")).alias("_d")))


def dim_date_from_days(days: DataFrame) -> DataFrame:
    """The date dimension over a one-column (`_d`, DATE) table of creation days, NULL included."""
    numbered = number_small(days.distinct(), "date_id", [_nf("_d")])
    d = F.col("_d")
    return numbered.select(
        "date_id",
        F.date_format(d, "yyyy-MM-dd").alias("date_string"),
        F.year(d).alias("date_year"),
        F.month(d).alias("date_month"),
        F.dayofmonth(d).alias("date_day"),
        F.quarter(d).alias("date_quarter"),
        weekday(d).alias("date_weekday"),
        sunday_week(d).alias("date_week"),
    )


def dim_agency(requests: DataFrame, code_width: int | None = AGENCY_CODE_WIDTH, name_width: int | None = TEXT_WIDTH) -> DataFrame:
    """One row per distinct (agency, agency_name) pair under folded comparison, cut to width after the distinct."""
    pairs = distinct_folded(requests, ["agency", "agency_name"]).select(
        cut("agency", code_width).alias("agency_code"), cut("agency_name", name_width).alias("agency_name")
    )
    order = [F.asc_nulls_first(F.upper("agency_code")), _nf("agency_code"), _nf("agency_name")]
    return number_small(pairs, "agency_id", order).select("agency_id", "agency_code", "agency_name")


def _income_dim(repaired: DataFrame, level: str, id_col: str, name_col: str,
                name_width: int | None = NAME_WIDTH, income_width: int | None = TEXT_WIDTH) -> DataFrame:
    rows = repaired.filter(F.col("level") == level)
    members = distinct_folded(rows, ["location", "all_households"]).select(
        cut("location", name_width).alias(name_col), cut("all_households", income_width).alias("median_income")
    )
    order = [F.asc_nulls_first(F.upper(name_col)), _nf(name_col), _nf("median_income")]
    return number_small(members, id_col, order).select(id_col, name_col, "median_income")


def income_dimensions(income: DataFrame) -> dict[str, DataFrame]:
    """The three income dimensions over income rows (level, location, all_households)."""
    return {
        "dim_income_borough": _income_dim(income, "borough", "borough_id", "borough_name"),
        "dim_income_district": _income_dim(income, "district", "district_id", "district_name"),
        "dim_income_zipcode": _income_dim(income, "zipcode", "zipcode_id", "zipcode"),
    }


def dim_income_borough(staging: DataFrame) -> DataFrame:
    return income_dimensions(repair_income_staging(staging))["dim_income_borough"]


def dim_income_district(staging: DataFrame) -> DataFrame:
    return income_dimensions(repair_income_staging(staging))["dim_income_district"]


def dim_income_zipcode(staging: DataFrame) -> DataFrame:
    return income_dimensions(repair_income_staging(staging))["dim_income_zipcode"]


_INCIDENT_ATTRS = [
    ("complaint_type", "complaint_type"),
    ("descriptor", "descriptor"),
    ("resolution_description", "description"),
    ("borough", "borough"),
    ("city", "district"),
    ("incident_zip", "zip_code"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
]


def latest_incidents(requests: DataFrame) -> DataFrame:
    """(incident_id, _b): per integer request number, its latest-closed version as a struct.

    Taking the maximum is associative, so this table can be merged with newer rows later.
    """
    keyed = requests.select(
        reads_as_long("unique_key").alias("incident_id"),
        parse_ts("closed_date").alias("_closed"),
        *[F.col(src) for src, _ in _INCIDENT_ATTRS],
    ).filter(F.col("incident_id").isNotNull())
    return keyed.groupBy("incident_id").agg(F.max(F.struct("_closed", *[F.col(src) for src, _ in _INCIDENT_ATTRS])).alias("_b"))


def dim_incident_from_latest(latest: DataFrame, width: int | None = TEXT_WIDTH) -> DataFrame:
    return latest.select("incident_id", *[cut(F.col(f"_b.{src}"), width).alias(dst) for src, dst in _INCIDENT_ATTRS])


def dim_incident(requests: DataFrame, width: int | None = TEXT_WIDTH) -> DataFrame:
    """One row per request number that reads as an integer: its latest-closed version, cut to width."""
    return dim_incident_from_latest(latest_incidents(requests), width)


def incident_key_stats(requests: DataFrame) -> DataFrame:
    """Counts for the load report: non-blank keys that are not integers, and integers with differing rows."""
    rows = requests.select(*REQUEST_COLUMNS)
    left_out = (
        rows.filter(~is_blank("unique_key") & reads_as_long("unique_key").isNull())
        .select("unique_key").distinct().agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("keys_left_out").alias("check"), "n")
    )
    versions = (
        rows.withColumn("_id", reads_as_long("unique_key")).filter(F.col("_id").isNotNull())
        .distinct().groupBy("_id").agg(F.count(F.lit(1)).alias("_v"))
        .agg(F.count_if(F.col("_v") > 1).alias("n"))
        .select(F.lit("keys_with_versions").alias("check"), "n")
    )
    return left_out.unionByName(versions)


def fact_rows(requests: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per request row: the six keys (-1 blank, NULL unmatched) and minutes to close, before grouping."""
    created = parse_ts("created_date")
    closed = parse_ts("closed_date")
    base = requests.select(
        F.when(is_blank("unique_key"), F.lit(-1).cast("bigint")).otherwise(reads_as_long("unique_key")).alias("incident_key"),
        "agency",
        "borough",
        "city",
        "incident_zip",
        F.to_date(created).alias("_day"),
        closed.alias("_closed"),
        F.when(is_blank("closed_date"), F.lit(-1).cast("bigint")).otherwise(minutes_between(created, closed)).alias("_minutes"),
    )
    out = lookup_ids(base, "agency", dims["dim_agency"], "agency_code", "agency_id", "agency_key")
    out = lookup_ids(out, "borough", dims["dim_income_borough"], "borough_name", "borough_id", "borough_key")
    out = lookup_ids(out, "city", dims["dim_income_district"], "district_name", "district_id", "district_key")
    out = lookup_ids(out, "incident_zip", dims["dim_income_zipcode"], "zipcode", "zipcode_id", "zipcode_key")
    dates = (
        dims["dim_date"].filter(F.col("date_string").isNotNull()).select(
            F.to_date("date_string").alias("_day"), F.col("date_id").alias("_date_id")
        )
    )
    out = out.join(dates, "_day", "left").withColumn(
        "date_key", F.when(F.col("_day").isNull(), F.lit(-1).cast("bigint")).otherwise(F.col("_date_id"))
    )
    return out.select(*FACT_KEYS, "_closed", "_minutes")


def fact_table(requests: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct six-key tuple, minutes from its latest-closed row, dense case_key by the keys."""
    return number_fact(fact_rows(requests, dims))


def number_fact(rows: DataFrame) -> DataFrame:
    """Group keyed rows (six keys, `_closed`, `_minutes`) to one row per tuple and number them."""
    grouped = rows.groupBy(*FACT_KEYS).agg(F.max(F.struct("_closed", "_minutes")).alias("_b")).select(
        *FACT_KEYS, F.col("_b._minutes").cast("int").alias("time_to_close_min")
    )
    numbered = number_dense(grouped, "case_key", [F.asc_nulls_first(k) for k in FACT_KEYS])
    return numbered.select("case_key", *FACT_KEYS, "time_to_close_min")


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def dimensions_of(requests: DataFrame, income: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions over request rows and income rows (level, location, all_households)."""
    dims = {"dim_date": dim_date(requests), "dim_agency": dim_agency(requests), "dim_incident": dim_incident(requests)}
    dims |= income_dimensions(income)
    # The small dimensions are read several times (lookups, reports); keep them once.
    for name in dims.keys() - {"dim_incident"}:
        dims[name] = dims[name].cache()
    return dims


def build_dimensions(requests: DataFrame, staging: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions over request rows and staged income files."""
    return dimensions_of(requests, repair_income_staging(staging))


def warehouse_of(requests: DataFrame, income: DataFrame) -> Warehouse:
    """All seven tables, dimensions first; the fact is numbered from checkpointed rows."""
    dims = dimensions_of(requests, income)
    return Warehouse(dims | {"fact_table": fact_table(requests, dims)})


def build_warehouse(requests: DataFrame, staging: DataFrame) -> Warehouse:
    """The warehouse over request rows and staged income files."""
    return warehouse_of(requests, repair_income_staging(staging))


# --- publishing ---------------------------------------------------------------------------
#
# Each refresh writes a new version folder, then publishes it by adding a new pointer file
# named after the version, which is written under another name and renamed when complete. Readers take the greatest pointer name, so a half-written version
# is never seen and the previous one stays readable until the new pointer exists. Nothing
# written by an earlier run is ever removed; a failed refresh removes only its own folder.

_POINTERS = "_published"
_VERSIONS = "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The record of the published version under a warehouse root, or None."""
    fs, folder, jvm = _fs(spark, os.path.join(root, _POINTERS))
    if not fs.exists(folder):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".json"))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(os.path.join(root, _POINTERS, names[-1])))
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


def _new_version_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_warehouse(spark: SparkSession, wh: Warehouse, root: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write all tables, in their declared form, to a new version folder, then publish it; returns that folder."""
    version = _new_version_name()
    target = os.path.join(root, _VERSIONS, version)
    try:
        for name in WAREHOUSE_TABLES:
            df = conform(wh[name], name)
            if name == "dim_incident":
                df = df.repartitionByRange("incident_id").sortWithinPartitions("incident_id")
            df.write.mode("errorifexists").parquet(os.path.join(target, name))
        for name, df in (extra or {}).items():
            df.write.mode("errorifexists").parquet(os.path.join(target, name))
    except Exception:
        fs, p, _ = _fs(spark, target)
        if fs.exists(p):
            fs.delete(p, True)
        raise
    record = {"version": version, "folder": target, "tables": WAREHOUSE_TABLES + sorted(extra or {})}
    fs, unfinished, jvm = _fs(spark, os.path.join(root, _POINTERS, f"{version}.part"))
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, jvm.org.apache.hadoop.fs.Path(os.path.join(root, _POINTERS, f"{version}.json"))):
        raise OSError(f"could not publish {target}")
    return target


def read_published(spark: SparkSession, root: str) -> Warehouse:
    """The published warehouse version under a root folder."""
    record = read_pointer(spark, root)
    if record is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return Warehouse({name: spark.read.parquet(os.path.join(record["folder"], name)) for name in record["tables"]})


def refresh_warehouse(spark: SparkSession, requests: DataFrame, staging: DataFrame, root: str) -> DataFrame:
    """Rebuild and publish the warehouse; returns (table_name, rows) read from the new version."""
    wh = build_warehouse(requests, staging)
    publish_warehouse(spark, wh, root)
    published = read_published(spark, root)
    counts = [published[name].select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def column_width(field: StructField) -> int | None:
    """The declared width of a text column of the warehouse; None for numbers."""
    return WAREHOUSE_WIDTHS.get(field.name, TEXT_WIDTH) if isinstance(field.dataType, StringType) else None


def conform(df: DataFrame, table: str) -> DataFrame:
    """`df` with exactly the declared columns of a warehouse table, in their order and of their types,
    texts cut to their width. Values that do not convert become null; a missing column is an error."""
    return df.select(*[cut(F.col(f.name).try_cast(f.dataType), column_width(f)).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields])


def column_report(wh: Warehouse) -> DataFrame:
    """One row per column of the seven tables: its place, type and declared width, its nulls and the
    length of its longest text. Each table is read once."""
    found = None
    for name in WAREHOUSE_TABLES:
        fields = wh[name].schema.fields
        measured = []
        for i, f in enumerate(fields):
            longest = F.max(F.length(f.name)) if isinstance(f.dataType, StringType) else F.lit(None)
            measured.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(i + 1).alias("column_no"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("column_type"), F.lit(column_width(f)).cast("int").alias("max_length"),
                F.count_if(F.col(f.name).isNull()).alias("nulls"), longest.cast("int").alias("longest"),
            ))
        rows = wh[name].agg(F.array(*measured).alias("c")).select(F.inline("c"))
        found = rows if found is None else found.unionByName(rows)
    return found


def create_warehouse(spark: SparkSession, root: str) -> str:
    """Publish an empty warehouse: the seven tables with their fixed schemas and no rows."""
    empty = {name: spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]) for name in WAREHOUSE_TABLES}
    return publish_warehouse(spark, Warehouse(empty), root)
