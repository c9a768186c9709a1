"""Distinct members of text columns compared ignoring case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import fold_key


def distinct_folded(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct tuple of `cols` under case- and accent-insensitive comparison
    (trailing spaces count; NULL equals only NULL). Each column keeps its smallest spelling
    in binary order.

    Exact duplicates are removed first with a partial aggregation, so the folded keys are
    computed on distinct tuples only.
    """
    exact = df.select(*cols).distinct()
    keyed = exact.select(*cols, *[fold_key(F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)])
    return keyed.groupBy(*[f"_k{i}" for i in range(len(cols))]).agg(
        *[F.min(c).alias(c) for c in cols]
    ).select(*cols)
