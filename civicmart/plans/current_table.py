"""The current-request table: one row per request number, kept in buckets and updated by merging.

Rows lie in folders by a hash of their request number. A merge reads only the buckets that hold
numbers of the new records, and rewrites only those in which a record wins. Applying the same
records again thus rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.plans.batches import delivered_rows, delivery_rank, history_rows, latest_version
from civicmart.session import written

BUCKETS = 64  # a table keeps the number of buckets that it was created with


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("unique_key"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str) -> None:
    """Replace the buckets that `rows` holds; large ones are written by several tasks."""
    rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def create(current: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store `current` (one row per request number, the request columns) as a new table."""
    _write(history_rows(current).withColumn("bucket", _bucket(buckets)), path)


def merge(spark: SparkSession, path: str, records: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge landed records into the table at `path`; returns the table read back.

    New numbers are inserted. A record replaces its number's row when it was closed later, or
    closed at the same time and delivered later. Records without a number are left out.
    """
    new = written(latest_version(delivered_rows(records)).withColumn("bucket", _bucket(buckets)))
    schema = new.schema
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most `buckets` numbers
    stored = spark.read.schema(schema).parquet(path).filter(F.col("bucket").isin(touched))
    # Only numbers and ranks are compared; whole rows move once, when their bucket is rewritten.
    known = stored.select("unique_key", delivery_rank().alias("known"))
    won = new.join(known, "unique_key", "left").filter(F.col("known").isNull() | (delivery_rank() > F.col("known")))
    won = written(won.select(*new.columns))
    changed = [r.bucket for r in won.select("bucket").distinct().collect()]
    if changed:
        kept = stored.filter(F.col("bucket").isin(changed)).join(won.select("unique_key"), "unique_key", "left_anti")
        # Buckets are replaced when all new files are written, so they can be read until then.
        _write(kept.unionByName(won), path)
    return spark.read.schema(schema).parquet(path)
