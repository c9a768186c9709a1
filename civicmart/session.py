"""Session helpers: where jobs keep intermediate and output tables.

Jobs cut lineage and write their outputs under the checkpoint folder that the cluster names
in `spark.checkpoint.dir` (a shared file system on a cluster). When it is unset, a fresh
local folder is used, and only in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="civicmart-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "civicmart", name, uuid.uuid4().hex)


def written(df: DataFrame) -> DataFrame:
    """`df` written as a new table under the checkpoint root and read back.

    For loops: a checkpoint keeps the size estimated for its plan, and joins multiply such
    estimates, so that after some turns planning takes longer than the work. A written table
    has its real size.
    """
    path = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_batches_small(spark: SparkSession) -> None:
    """Let Spark hand rows to Python a few megabytes at a time, unless the session names a size.

    A Python worker holds two batches at once, by default of 64 MB each, beside what it makes of them.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "4m")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(int(value), 1)
    except ValueError:
        return 200
