"""The daily pull: each run fetches the requests created 48 to 24 hours before it.

A run can be the pull of one day or a whole range of missed or repeated days at once. Runs are a
day apart and their windows meet, so that arithmetic on the creation time tells the one window
that holds a record, or the two that share it as their bound; no join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import exact_seconds, lagged_window, parse_ts
from civicmart.schemas import REQUEST_COLUMNS
from civicmart.sources.tables import replace_parts

DAY = 86_400  # seconds between runs, and in a window


def delivered(records: DataFrame, first_run: dt.datetime, last_run: dt.datetime) -> DataFrame:
    """The records that each daily run from the first to the last fetches: run_at, window_start,
    window_end and the request columns. Windows include both ends. Records without a readable
    creation time are never fetched."""
    first = F.lit(first_run.isoformat()).cast("timestamp_ntz")
    age = exact_seconds(lagged_window(first)[0], parse_ts("created_date"))
    window = F.floor(age / DAY).cast("int")
    runs = F.when(age % DAY == 0, F.array(window - 1, window)).otherwise(F.array(window))
    last = (last_run - first_run) // dt.timedelta(seconds=DAY)
    rows = records.select(*REQUEST_COLUMNS, F.explode(runs).alias("_run")).filter(F.col("_run").between(0, last))
    rows = rows.withColumn("run_at", first + F.make_dt_interval(days=F.col("_run")))
    start, end = lagged_window("run_at")
    return rows.select("run_at", start.alias("window_start"), end.alias("window_end"), *REQUEST_COLUMNS)


def pull(records: DataFrame, first_run: dt.datetime, last_run: dt.datetime, history: str) -> DataFrame:
    """Append what the runs fetch from `records` to the table at `history`, made if it is missing;
    the whole table read back. A run that is repeated replaces its own rows only."""
    last = (last_run - first_run) // dt.timedelta(seconds=DAY)
    first = F.lit(first_run.isoformat()).cast("timestamp_ntz")
    runs = records.sparkSession.range(last + 1).select((first + F.make_dt_interval(days=F.col("id").cast("int"))).alias("run_at"))
    return replace_parts(delivered(records, first_run, last_run), runs, history, {"run_id": F.date_format("run_at", "yyyyMMdd'T'HHmmss")})
