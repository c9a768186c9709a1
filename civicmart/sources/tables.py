"""Loading the input tables of a tables folder (one Parquet table per name)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, e.g. load(spark, folder, 'service_requests')."""
    return spark.read.parquet(table_path(tables_dir, name))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "service_requests")


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "request_batches")


def income_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "income_pages")


def income_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "income_staging")


def replace_parts(rows: DataFrame, parts: DataFrame, path: str, folders: dict[str, Column]) -> DataFrame:
    """Replace the rows of every part of `parts` in the table at `path`, also of parts without new
    rows; returns the whole table read back. A missing table is made.

    The columns of `parts` name a part; `rows` has them too, and `folders` makes the folder names
    from them. Only folders that receive rows are overwritten, so each part gets one row that marks
    it as replaced and is left out when reading. Large parts are written by several tasks.
    """
    marked = rows.withColumn("is_marker", F.lit(False)).unionByName(parts.withColumn("is_marker", F.lit(True)), allowMissingColumns=True)
    marked = marked.withColumns(folders)
    (marked.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(path))
    # Folder names carry no types, so the schema is declared.
    return rows.sparkSession.read.schema(marked.schema).parquet(path).filter("not is_marker").select(rows.columns)
