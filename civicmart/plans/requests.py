"""Request-history analytics.

The history holds repeated deliveries of each request (exact re-appends, and an open
version followed later by the closed one). Most reports first reduce it to one current row
per request number with `current_requests`, then aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import (
    borough_norm,
    exact_seconds,
    is_blank,
    minutes_between,
    month_start,
    parse_ts,
    reads_as_long,
    week_start,
)
from civicmart.schemas import REQUEST_COLUMNS


def current_requests(requests: DataFrame) -> DataFrame:
    """One current row per request number (exact text; NULL and '' keys left out).

    The kept row has the latest parsed closed_date (NULL last), then the greatest of the 20
    columns in binary order. `versions` counts the key's distinct rows. Rows are dealt by request
    number once, which serves both the distinct rows and the choice among them.
    """
    rows = requests.select(*REQUEST_COLUMNS).filter(~is_blank("unique_key")).repartition("unique_key").distinct()
    best = rows.groupBy("unique_key").agg(
        F.max(F.struct(parse_ts("closed_date").alias("_closed"), *[F.col(c) for c in REQUEST_COLUMNS])).alias("_b"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in REQUEST_COLUMNS], "versions")


def request_durations(current: DataFrame, *also: Column | str) -> DataFrame:
    """Minutes to close per current request, with open, unparsed and negative states apart; `also`
    names further columns."""
    created = parse_ts("created_date")
    closed = parse_ts("closed_date")
    minutes = minutes_between(created, closed)
    return current.select(
        "unique_key",
        "agency",
        "complaint_type",
        created.alias("created"),
        closed.alias("closed"),
        minutes.alias("minutes"),
        F.when(is_blank("closed_date"), "open")
        .when(minutes.isNull(), "unparsed")
        .when(minutes < 0, "negative")
        .otherwise("closed")
        .alias("state"),
        *also,
    )


def closed_durations(current: DataFrame) -> DataFrame:
    return request_durations(current).filter(F.col("state") == "closed")


def daily_requests_by_borough(current: DataFrame) -> DataFrame:
    """Requests and still-open requests per creation day and normalised borough."""
    created = parse_ts("created_date")
    return (
        current.select(
            F.to_date(created).alias("day"),
            borough_norm("borough").alias("borough_norm"),
            is_blank("closed_date").alias("_open"),
        )
        .filter(F.col("day").isNotNull())
        .groupBy("day", "borough_norm")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("_open").alias("still_open"))
    )


def weekly_complaint_trends(current: DataFrame) -> DataFrame:
    """Requests per Sunday-starting week and complaint type, with the change from the week before."""
    weekly = (
        current.select(week_start(F.to_date(parse_ts("created_date"))).alias("week_start"), "complaint_type")
        .filter(F.col("week_start").isNotNull())
        .groupBy("week_start", "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("_ws"),
        F.col("complaint_type").alias("_ct"),
        F.col("requests").alias("previous_requests"),
    )
    joined = weekly.join(
        prev,
        (weekly.week_start == prev._ws) & weekly.complaint_type.eqNullSafe(prev._ct),
        "left",
    )
    return joined.select(
        "week_start",
        "complaint_type",
        "requests",
        F.coalesce("previous_requests", F.lit(0)).cast("bigint").alias("previous_requests"),
        (F.col("requests") - F.coalesce("previous_requests", F.lit(0))).cast("bigint").alias("change"),
    )


def top_complaints_by_borough(current: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent complaint types per normalised borough (ties by type name)."""
    counts = (
        current.filter(F.col("complaint_type").isNotNull())
        .groupBy(borough_norm("borough").alias("borough_norm"), "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("borough_norm").orderBy(F.desc("requests"), F.asc("complaint_type"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("borough_norm", F.col("rank").cast("int"), "complaint_type", "requests")
    )


def channel_mix_by_borough(current: DataFrame) -> DataFrame:
    """Requests per intake channel within each normalised borough, and their share."""
    counts = current.groupBy(
        borough_norm("borough").alias("borough_norm"), F.col("open_data_channel_type").alias("channel")
    ).agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("borough_norm"))
    return counts.select("borough_norm", "channel", "requests", (F.col("requests") / total).cast("double").alias("share"))


def hotspot_grid_counts(current: DataFrame) -> DataFrame:
    """Requests and distinct complaint types per month on a 0.01-degree grid (about 1 km)."""
    lat = F.col("latitude").try_cast("decimal(38,12)")
    lon = F.col("longitude").try_cast("decimal(38,12)")
    cells = current.select(
        month_start(parse_ts("created_date")).alias("month"),
        F.floor(lat * F.lit(100)).cast("int").alias("cell_lat"),
        F.floor(lon * F.lit(100)).cast("int").alias("cell_lon"),
        "complaint_type",
        parse_ts("created_date").alias("_c"),
        lat.alias("_lat"),
        lon.alias("_lon"),
    ).filter(F.col("_c").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    return cells.groupBy("month", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("complaint_type").alias("complaint_types")
    )


def _ceil_rank(n, pct: int):
    """ceil(pct/100 * n) in integer arithmetic."""
    return F.floor((n * F.lit(pct) + F.lit(99)) / F.lit(100)).cast("bigint")


def resolution_percentiles_by_agency(current: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and maximum minutes to close, per agency.

    Durations are first counted per (agency, minutes), so the running sums walk distinct
    values rather than rows; that keeps a busy agency's work bounded by its distinct values.
    """
    counts = closed_durations(current).groupBy("agency", "minutes").agg(F.count(F.lit(1)).alias("_cnt"))
    by_agency = Window.partitionBy("agency")
    running = by_agency.orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_cnt").over(running)).withColumn("_n", F.sum("_cnt").over(by_agency))
    return ranked.groupBy("agency").agg(
        F.max("_n").cast("bigint").alias("n"),
        F.min(F.when(F.col("_cum") >= _ceil_rank(F.col("_n"), 50), F.col("minutes"))).cast("bigint").alias("p50"),
        F.min(F.when(F.col("_cum") >= _ceil_rank(F.col("_n"), 90), F.col("minutes"))).cast("bigint").alias("p90"),
        F.max("minutes").cast("bigint").alias("max_minutes"),
    )


def approx_resolution_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per agency from mergeable quantile sketches."""
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (
        closed_durations(current)
        .groupBy("agency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("agency", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def sla_compliance_by_agency_month(current: DataFrame, days: int = 7) -> DataFrame:
    """Share of closed requests closed within `days` days, per agency and creation month."""
    return (
        closed_durations(current)
        .groupBy("agency", month_start("created").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("closed"),
            F.count_if(F.col("minutes") <= F.lit(days * 1440)).alias("within_target"),
        )
        .withColumn("share", (F.col("within_target") / F.col("closed")).cast("double"))
    )


def closure_lag_histogram(current: DataFrame) -> DataFrame:
    """Closed requests per agency in doubling buckets of minutes to close."""
    # floor(log2(m + 1)) exactly: the bit length of (m + 1), minus one.
    m1 = (F.col("minutes") + F.lit(1)).cast("bigint")
    bucket = (F.length(F.bin(m1)) - F.lit(1)).cast("int")
    return (
        closed_durations(current)
        .groupBy("agency", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("agency", "bucket", F.expr("shiftleft(1L, bucket) - 1").alias("lower_minutes"), "requests")
    )


def open_requests(current: DataFrame, as_of: str, *keep: str) -> DataFrame:
    """The columns `keep`, created and age in seconds (exact) of the requests open at `as_of`."""
    t = F.lit(as_of).try_cast("timestamp_ntz")
    closed = parse_ts("closed_date")
    rows = current.select(*keep, parse_ts("created_date").alias("created"), closed.alias("_closed"), is_blank("closed_date").alias("_blank"))
    still_open = F.col("_blank") | (F.col("_closed").isNotNull() & (F.col("_closed") > t))
    rows = rows.filter(F.col("created").isNotNull() & (F.col("created") <= t) & still_open)
    return rows.select(*keep, "created", exact_seconds("created", t).alias("age"))


def open_backlog_by_agency(current: DataFrame, as_of: str = "2022-09-30T00:00:00") -> DataFrame:
    """Requests open at `as_of` per agency, with the oldest creation time and mean age in days."""
    return open_requests(current, as_of, "agency").groupBy("agency").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.min("created").alias("oldest_created"),
        F.avg(F.col("age").cast("double") / F.lit(86_400.0)).cast("double").alias("mean_age_days"),
    )


def approx_distinct_requests_by_zip(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct request numbers per ZIP over the raw history (HyperLogLog++)."""
    return (
        requests.filter(F.col("incident_zip").isNotNull() & ~is_blank("unique_key"))
        .groupBy("incident_zip")
        .agg(F.approx_count_distinct("unique_key", rsd).cast("bigint").alias("est_requests"))
    )


def heavy_hitter_locations(current: DataFrame, k: int = 20) -> DataFrame:
    """The k street locations (address upper-cased and trimmed, ZIP) with the most requests.

    Counts come from a partial-then-final aggregation and the top k from a distributed
    take-ordered, so the estimate is exact and never below the true count.
    """
    rows = current.filter(~is_blank("incident_address") & ~is_blank("incident_zip"))
    counts = rows.groupBy(
        F.upper(F.trim("incident_address")).alias("location_address"), "incident_zip"
    ).agg(F.count(F.lit(1)).alias("est_requests"))
    return counts.orderBy(F.desc("est_requests"), "location_address", "incident_zip").limit(k)


def stratified_request_sample(current: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample with the same fraction in every borough stratum.

    Each row's draw is a seeded 64-bit hash of its request number, so the sample does not
    depend on partitioning or row order and is unrelated to any other column.
    """
    h = F.xxhash64(F.lit(seed), F.col("unique_key"))
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
    return current.filter(u < F.lit(fraction)).select(*REQUEST_COLUMNS)


def volume_anomalies(current: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days when a complaint type's count is at least `threshold` standard deviations above
    the mean of the previous `window_days` days (days without requests count 0)."""
    daily = (
        current.select("complaint_type", F.to_date(parse_ts("created_date")).alias("day"))
        .filter(F.col("day").isNotNull() & F.col("complaint_type").isNotNull())
        .groupBy("complaint_type", "day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    spans = daily.groupBy("complaint_type").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    series = spans.select("complaint_type", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = series.join(daily, ["complaint_type", "day"], "left").withColumn(
        "requests", F.coalesce("requests", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("complaint_type").orderBy("day").rowsBetween(-window_days, -1)
    stats = (
        full.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("trailing_mean", F.avg("requests").over(w).cast("double"))
        .withColumn("trailing_std", F.stddev_pop("requests").over(w).cast("double"))
        .filter((F.col("_n") == window_days) & (F.col("trailing_std") > 0))
        .withColumn("z", ((F.col("requests") - F.col("trailing_mean")) / F.col("trailing_std")).cast("double"))
    )
    return stats.filter(F.col("z") >= threshold).select(
        "complaint_type", "day", "requests", "trailing_mean", "trailing_std", "z"
    )


def request_key_audit(requests: DataFrame) -> DataFrame:
    """Request numbers that are missing, unreadable or repeated, with their version counts."""
    rows = requests.select(*REQUEST_COLUMNS)
    exact = rows.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = exact.groupBy("unique_key").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_if(is_blank("closed_date")).cast("bigint").alias("open_versions"),
    )
    readable = reads_as_long("unique_key").isNotNull()
    return per_key.withColumn("reads_as_integer", readable).filter(
        is_blank("unique_key") | ~readable | (F.col("rows") > 1)
    ).select("unique_key", "rows", "versions", "open_versions", "reads_as_integer")


def _header_row():
    """True when every cell equals its own column name (a header line loaded as data)."""
    cond = F.lit(True)
    for c in REQUEST_COLUMNS:
        cond = cond & (F.col(c) == F.lit(c))
    return F.coalesce(cond, F.lit(False))


def validation_reason(requests: DataFrame) -> DataFrame:
    """Every history row with `reason` = the first rule it breaks, NULL when clean."""
    created = parse_ts("created_date")
    closed = parse_ts("closed_date")
    zip_ok = is_blank("incident_zip") | F.col("incident_zip").rlike(r"^[0-9]{5}\z")
    reason = (
        F.when(_header_row(), "header_row")
        .when(is_blank("unique_key"), "blank_key")
        .when(reads_as_long("unique_key").isNull(), "bad_key")
        .when(created.isNull(), "bad_created")
        .when(~is_blank("closed_date") & closed.isNull(), "bad_closed")
        .when(closed.isNotNull() & (closed < created), "closed_before_created")
        .when(~zip_ok, "bad_zip")
    )
    return requests.select(*REQUEST_COLUMNS, reason.alias("reason"))


def filter_request_window(requests: DataFrame, start: str, end: str, closed: str = "both") -> DataFrame:
    """History rows whose parsed created_date lies in [start, end] ('both') or [start, end) ('left')."""
    c = parse_ts("created_date")
    lo = F.lit(start).try_cast("timestamp_ntz")
    hi = F.lit(end).try_cast("timestamp_ntz")
    if closed == "both":
        cond = (c >= lo) & (c <= hi)
    elif closed == "left":
        cond = (c >= lo) & (c < hi)
    else:
        raise ValueError("closed must be 'both' or 'left'")
    return requests.filter(cond).select(*REQUEST_COLUMNS)


def cap_window_rows(requests: DataFrame, start: str, end: str, n: int = 10000) -> DataFrame:
    """At most n rows of a creation window in a fixed total order, with rank 1..n.

    The top n come from a distributed take-ordered; only n rows are then numbered.
    """
    rows = filter_request_window(requests, start, end, "both").withColumn("_c", parse_ts("created_date"))
    order = [F.asc_nulls_first("_c")] + [F.asc_nulls_first(c) for c in REQUEST_COLUMNS]
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *REQUEST_COLUMNS
    )


def monthly_resolution_by_agency(current: DataFrame) -> DataFrame:
    """Per agency and creation month: closed requests, exact nearest-rank median and 90th
    percentile minutes to close, and mean minutes. Durations are counted per distinct
    (agency, month, minutes) first, so ranking walks distinct values only."""
    closed = closed_durations(current).select("agency", month_start("created").alias("month"), "minutes")
    counts = closed.groupBy("agency", "month", "minutes").agg(F.count(F.lit(1)).alias("_cnt"))
    group = Window.partitionBy("agency", "month")
    running = group.orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_cnt").over(running)).withColumn("_n", F.sum("_cnt").over(group))
    return ranked.groupBy("agency", "month").agg(
        F.max("_n").cast("bigint").alias("closed"),
        F.min(F.when(F.col("_cum") >= _ceil_rank(F.col("_n"), 50), F.col("minutes"))).cast("bigint").alias("p50"),
        F.min(F.when(F.col("_cum") >= _ceil_rank(F.col("_n"), 90), F.col("minutes"))).cast("bigint").alias("p90"),
        (F.sum(F.col("minutes") * F.col("_cnt")) / F.sum("_cnt")).cast("double").alias("mean_minutes"),
    )
