"""Reports over the warehouse: volume and resolution by area beside income, and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import parse_money
from civicmart.operators.lookup import lookup_ids
from civicmart.plans.requests import open_requests
from civicmart.plans.warehouse import Warehouse
from civicmart.schemas import FACT_KEYS, WAREHOUSE_TABLES

# level -> (fact key, dimension, id column, name column)
LEVELS = {
    "borough": ("borough_key", "dim_income_borough", "borough_id", "borough_name"),
    "district": ("district_key", "dim_income_district", "district_id", "district_name"),
    "zipcode": ("zipcode_key", "dim_income_zipcode", "zipcode_id", "zipcode"),
}


def incidents_by_location(wh: Warehouse, level: str) -> DataFrame:
    """Distinct incidents and fact rows per area of `level`, plus the blank (-1) and unmatched
    (NULL) rows, each present even when empty."""
    key, dim_name, id_col, name_col = LEVELS[level]
    fact = wh["fact_table"]
    counts = fact.groupBy(key).agg(
        F.count_distinct(F.when(F.col("incident_key") >= 0, F.col("incident_key"))).alias("incidents"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    dim = wh[dim_name].select(F.col(id_col).cast("bigint").alias(key), name_col, "median_income")
    spark = fact.sparkSession
    extra = spark.createDataFrame([(-1,), (None,)], f"{key} bigint").select(
        key, F.lit(None).cast("string").alias(name_col), F.lit(None).cast("string").alias("median_income")
    )
    rows = dim.unionByName(extra)
    joined = rows.join(counts.withColumnRenamed(key, "_k"), rows[key].eqNullSafe(F.col("_k")), "left")
    return joined.select(
        key,
        name_col,
        "median_income",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def service_by_income(wh: Warehouse, level: str) -> DataFrame:
    """Per area: distinct incidents, closed incidents and their mean minutes to close, beside income.

    Each incident's minutes are its largest value among the area's fact rows; open (-1) and
    unknown minutes do not count as closed. Minutes are censored by the fetch window.
    """
    key, dim_name, id_col, name_col = LEVELS[level]
    per_incident = (
        wh["fact_table"]
        .filter(F.col(key).isNotNull() & (F.col(key) >= 0) & (F.col("incident_key") >= 0))
        .groupBy(key, "incident_key")
        .agg(F.max("time_to_close_min").alias("_m"))
    )
    closed = F.col("_m") >= 0
    per_area = per_incident.groupBy(key).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(closed).alias("closed_requests"),
        F.avg(F.when(closed, F.col("_m"))).cast("double").alias("mean_minutes"),
    )
    dim = wh[dim_name].select(F.col(id_col).cast("bigint").alias(key), name_col, "median_income")
    joined = dim.join(per_area, key, "left")
    return joined.select(
        key,
        name_col,
        "median_income",
        parse_money("median_income").alias("income_value"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("closed_requests", F.lit(0)).cast("bigint").alias("closed_requests"),
        "mean_minutes",
    )


def income_quintile_service(wh: Warehouse) -> DataFrame:
    """ZIP areas with a known income in five equal-rank groups, poorest first, with their service."""
    areas = service_by_income(wh, "zipcode").filter(F.col("income_value").isNotNull())
    # One window over the ZIP dimension's rows, whose size is fixed by the income page.
    w = Window.orderBy("income_value", "zipcode_key")
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ranked = areas.withColumn("_r", F.row_number().over(w)).withColumn("_n", n)
    ranked = ranked.withColumn("quintile", (F.floor(F.lit(5) * (F.col("_r") - 1) / F.col("_n")) + 1).cast("int"))
    weighted = F.sum(F.when(F.col("mean_minutes").isNotNull(), F.col("mean_minutes") * F.col("closed_requests")))
    closed_total = F.sum("closed_requests")
    return ranked.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("areas"),
        F.min("income_value").cast("decimal(12,2)").alias("min_income"),
        F.max("income_value").cast("decimal(12,2)").alias("max_income"),
        F.sum("requests").cast("bigint").alias("requests"),
        closed_total.cast("bigint").alias("closed_requests"),
        F.when(closed_total > 0, weighted / closed_total).cast("double").alias("mean_minutes"),
    )


def borough_income_gap(wh: Warehouse) -> DataFrame:
    """Per borough, mean minutes to close in the poorest and the richest fifth of its ZIP areas.

    A request counts once in each area, with its largest minutes, when it is closed. Areas without
    a readable income or a closed request are left out.
    """
    areas = wh["dim_income_zipcode"].select(F.col("zipcode_id").alias("zipcode_key"), parse_money("median_income").alias("income_value"))
    known = F.col("borough_key").isNotNull() & (F.col("borough_key") >= 0) & (F.col("incident_key") >= 0)
    closed = (
        wh["fact_table"].filter(known)
        .groupBy("borough_key", "zipcode_key", "incident_key").agg(F.max("time_to_close_min").alias("_m")).filter("_m >= 0")
        .groupBy("borough_key", "zipcode_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("_m").alias("_m"))
        .join(areas.filter(F.col("income_value").isNotNull()), "zipcode_key")
    )
    # Windows over a borough's ZIP areas, whose number is fixed by the income page.
    borough = Window.partitionBy("borough_key")
    place = F.row_number().over(borough.orderBy("income_value", "zipcode_key")) - 1
    placed = closed.withColumn("_fifth", F.floor(5 * place / F.count(F.lit(1)).over(borough)) + 1)
    mean = lambda fifth: F.sum(F.when(F.col("_fifth") == fifth, F.col("_m"))) / F.sum(F.when(F.col("_fifth") == fifth, F.col("_n")))
    gaps = placed.groupBy("borough_key").agg(F.count(F.lit(1)).alias("zips"), mean(1).alias("poorest_minutes"), mean(5).alias("richest_minutes"))
    names = wh["dim_income_borough"].select(F.col("borough_id").cast("bigint").alias("borough_key"), "borough_name")
    ratio = F.when(F.col("richest_minutes") != 0, F.col("poorest_minutes") / F.col("richest_minutes"))
    return names.join(gaps, "borough_key", "left").select(
        "borough_key", "borough_name", F.coalesce("zips", F.lit(0)).cast("bigint").alias("zips"), "poorest_minutes", "richest_minutes", ratio.alias("minutes_ratio")
    )


def stale_open_requests_by_district(current: DataFrame, districts: DataFrame, as_of: str = "2022-09-30T00:00:00", min_days: int = 30) -> DataFrame:
    """Requests open at `as_of`, and those open for more than `min_days` days, per row of the district
    dimension, plus the blank (-1) and unmatched (NULL) districts, each present even when empty."""
    stale = F.col("age") > min_days * 86_400
    by_city = open_requests(current, as_of, "city").groupBy("city").agg(F.count(F.lit(1)).alias("_open"), F.count_if(stale).alias("_stale"))
    keyed = lookup_ids(by_city, "city", districts, "district_name", "district_id", "_key")
    counts = keyed.groupBy("_key").agg(F.sum("_open").alias("_open"), F.sum("_stale").alias("_stale"))
    rows = districts.select(F.col("district_id").cast("bigint").alias("district_key"), "district_name", "median_income")
    extra = current.sparkSession.createDataFrame([(-1, None, None), (None, None, None)], "district_key bigint, district_name string, median_income string")
    return rows.unionByName(extra).join(counts, F.col("district_key").eqNullSafe(F.col("_key")), "left").select(
        "district_key", "district_name", "median_income", parse_money("median_income").alias("income_value"),
        F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_requests"), F.coalesce("_stale", F.lit(0)).cast("bigint").alias("stale_requests"),
    )


def _guarded_corr(x, y):
    both = x.isNotNull() & y.isNotNull()
    n = F.count_if(both)
    vx = F.var_pop(F.when(both, x.cast("double")))
    vy = F.var_pop(F.when(both, y.cast("double")))
    return F.when((n >= 3) & (vx > 0) & (vy > 0), F.corr(F.when(both, x.cast("double")), F.when(both, y.cast("double"))))


def income_resolution_correlation(wh: Warehouse, min_requests: int = 30) -> DataFrame:
    """Pearson correlation of income with request volume and with mean minutes, per level."""
    parts = []
    for level in LEVELS:
        s = service_by_income(wh, level).filter(F.col("income_value").isNotNull() & (F.col("requests") >= min_requests))
        parts.append(
            s.agg(
                F.count(F.lit(1)).alias("areas"),
                _guarded_corr(F.col("income_value"), F.col("requests")).alias("corr_requests"),
                _guarded_corr(F.col("income_value"), F.col("mean_minutes")).alias("corr_minutes"),
            ).select(F.lit(level).alias("level"), "areas", "corr_requests", "corr_minutes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_KEY_DIMS = {
    "incident_key": ("dim_incident", "incident_id"),
    "agency_key": ("dim_agency", "agency_id"),
    "borough_key": ("dim_income_borough", "borough_id"),
    "district_key": ("dim_income_district", "district_id"),
    "zipcode_key": ("dim_income_zipcode", "zipcode_id"),
    "date_key": ("dim_date", "date_id"),
}


def _key_states(wh: Warehouse, key: str) -> DataFrame:
    """Per fact key value: its row count and whether its dimension holds it."""
    dim_name, id_col = _KEY_DIMS[key]
    counts = wh["fact_table"].groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    ids = wh[dim_name].select(F.col(id_col).cast("bigint").alias("_id")).distinct().withColumn("_in", F.lit(True))
    if key != "incident_key":
        ids = ids
    return counts.join(ids, counts[key] == ids["_id"], "left").select(
        F.col(key).alias("_v"), "_rows", F.coalesce("_in", F.lit(False)).alias("_in")
    )


def fact_key_coverage(wh: Warehouse) -> DataFrame:
    """How each fact foreign key resolves: matched, blank sentinel, unmatched NULL, or orphan."""
    parts = []
    for key in FACT_KEYS:
        s = _key_states(wh, key)
        v = F.col("_v")
        total = F.coalesce(F.sum("_rows"), F.lit(0))
        matched = F.coalesce(F.sum(F.when((v >= 0) & F.col("_in"), F.col("_rows"))), F.lit(0))
        parts.append(
            s.agg(
                total.alias("total"),
                matched.alias("matched"),
                F.coalesce(F.sum(F.when(v == -1, F.col("_rows"))), F.lit(0)).alias("sentinel"),
                F.coalesce(F.sum(F.when(v.isNull(), F.col("_rows"))), F.lit(0)).alias("unmatched"),
                F.coalesce(F.sum(F.when((v >= 0) & ~F.col("_in"), F.col("_rows"))), F.lit(0)).alias("orphan"),
            ).select(
                F.lit(key).alias("key_column"),
                *[F.col(c).cast("bigint") for c in ("total", "matched", "sentinel", "unmatched", "orphan")],
                F.when(F.col("total") > 0, F.col("matched") / F.col("total")).cast("double").alias("matched_share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agency_fanout_report(wh: Warehouse) -> DataFrame:
    """Agency codes held by several dimension rows, with the fact rows and requests they touch."""
    dim = wh["dim_agency"]
    multi = dim.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.array_sort(F.collect_list("agency_name")).alias("names"),
        F.collect_list("agency_id").alias("_ids"),
    ).filter(F.col("dim_rows") > 1)
    ids = multi.select("agency_code", F.explode("_ids").alias("agency_key"))
    touched = wh["fact_table"].join(ids, "agency_key").groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(F.when(F.col("incident_key") >= 0, F.col("incident_key"))).alias("requests"),
    )
    return multi.join(touched, "agency_code", "left").select(
        "agency_code",
        F.col("dim_rows").cast("bigint"),
        "names",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
    )


def load_report(wh: Warehouse, incident_stats: DataFrame | None = None) -> DataFrame:
    """Row counts and key violations per warehouse table."""
    first_cols = {
        "dim_date": "date_id",
        "dim_agency": "agency_id",
        "dim_incident": "incident_id",
        "dim_income_borough": "borough_id",
        "dim_income_district": "district_id",
        "dim_income_zipcode": "zipcode_id",
        "fact_table": "case_key",
    }
    parts = []
    for name in WAREHOUSE_TABLES:
        idc = first_cols[name]
        per_id = wh[name].groupBy(idc).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_id.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(idc).isNull(), F.col("_n"))), F.lit(0)).alias("null_id"),
            F.count_if(F.col(idc).isNotNull() & (F.col("_n") > 1)).alias("repeated_id"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count")) for c in ("rows", "null_id", "repeated_id")]
                    )
                ).alias("_c"),
            ).select("table_name", "_c.check", "_c.count")
        )
    for key in FACT_KEYS:
        s = _key_states(wh, key)
        v = F.col("_v")
        agg = s.agg(
            F.coalesce(F.sum(F.when(v == -1, F.col("_rows"))), F.lit(0)).alias("sentinel"),
            F.coalesce(F.sum(F.when(v.isNull(), F.col("_rows"))), F.lit(0)).alias("null"),
            F.coalesce(F.sum(F.when((v >= 0) & ~F.col("_in"), F.col("_rows"))), F.lit(0)).alias("orphan"),
        )
        parts.append(
            agg.select(
                F.lit("fact_table").alias("table_name"),
                F.explode(
                    F.array(
                        *[F.struct(F.lit(f"{key}_{c}").alias("check"), F.col(c).cast("bigint").alias("count")) for c in ("sentinel", "null", "orphan")]
                    )
                ).alias("_c"),
            ).select("table_name", "_c.check", "_c.count")
        )
    if incident_stats is not None:
        parts.append(incident_stats.select(F.lit("dim_incident").alias("table_name"), "check", F.col("n").cast("bigint").alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
