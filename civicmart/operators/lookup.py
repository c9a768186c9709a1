"""Dimension lookups: left joins from facts to small dimensions on folded text keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import fold_key, is_blank

def lookup_ids(
    facts: DataFrame,
    source_col: str,
    dim: DataFrame,
    dim_col: str,
    dim_id: str,
    out_col: str,
) -> DataFrame:
    """Add `out_col`: -1 when `source_col` is blank, else the id of every dimension row whose
    `dim_col` equals it ignoring case and accents (one output row per match), else NULL.
    """
    key = f"_fk_{out_col}"
    ids = f"_id_{out_col}"
    side = dim.select(fold_key(F.col(dim_col)).alias(key), F.col(dim_id).alias(ids)).filter(
        F.col(key).isNotNull()
    )
    probe = facts.withColumn(
        key, F.when(is_blank(source_col), F.lit(None).cast("string")).otherwise(fold_key(F.col(source_col)))
    )
    joined = probe.join(side, key, "left")
    return joined.withColumn(
        out_col,
        F.when(is_blank(source_col), F.lit(-1).cast("bigint")).otherwise(F.col(ids).cast("bigint")),
    ).drop(key, ids)


def lookup_folded(
    facts: DataFrame,
    key_col: str,
    blank_col: str,
    dim: DataFrame,
    dim_col: str,
    dim_id: str,
    out_col: str,
) -> DataFrame:
    """As `lookup_ids`, for facts that already carry the folded key and the blank flag."""
    ids = f"_id_{out_col}"
    side = (
        dim.select(fold_key(F.col(dim_col)).alias(key_col), F.col(dim_id).alias(ids)).filter(F.col(key_col).isNotNull())
    )
    joined = facts.join(side, key_col, "left")
    return joined.withColumn(
        out_col, F.when(F.col(blank_col), F.lit(-1).cast("bigint")).otherwise(F.col(ids).cast("bigint"))
    ).drop(ids)
