"""Surrogate ids numbered 1..n in a fixed order.

`number_small` uses one global window and is meant for tables whose size is bounded by a
value domain (days, agencies, areas of a web page). `number_dense` numbers tables of any
size without a single-partition sort: it range-partitions and sorts the rows, counts each
partition, turns the counts into offsets with a running sum over that tiny table, and adds
each row's position within its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.session import checkpoint_root, shuffle_partitions

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
_TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def _partitions_for(df: DataFrame) -> int:
    """Enough range partitions that each holds about 256 MB by the optimizer's size estimate,
    and never fewer than the session's shuffle partitions. Plans without size statistics
    (for example checkpointed data, reported as the default size) keep the session value."""
    base = shuffle_partitions(df.sparkSession)
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        unknown = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str((1 << 63) - 1)))
    except Exception:
        return base
    if size >= unknown or size >= (1 << 60):
        return base
    return max(base, -(-size // _TARGET_PARTITION_BYTES))


def number_small(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Add `name` = 1..n by `order` (one window over the whole table; small tables only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def number_dense(df: DataFrame, name: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..n by `order`, computed in parallel.

    `order` should identify rows uniquely, so that positions are reproducible. The sorted,
    tagged rows are checkpointed to the session's checkpoint folder, so a lost executor
    recomputes nothing that could renumber rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or _partitions_for(df)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One offset row per partition: the broadcast side is bounded by the partition count.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + F.lit(1)).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
