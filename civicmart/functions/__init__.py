"""Column functions: text normalisation, timestamp parsing and duration arithmetic.

Every function maps Columns to a Column built from Spark built-ins, so the expressions stay
inside the JVM and whole-stage code generation.
"""

from civicmart.functions.text import (
    borough_norm,
    cut,
    drop_suffix,
    fold_key,
    is_blank,
    keep_suffix,
    parse_money,
    reads_as_long,
    recode,
    to_long,
)
from civicmart.functions.time import (
    exact_seconds,
    lagged_window,
    minutes_between,
    month_start,
    parse_ts,
    sunday_week,
    week_start,
    weekday,
    whole_seconds,
)

__all__ = [
    "borough_norm",
    "cut",
    "drop_suffix",
    "exact_seconds",
    "fold_key",
    "is_blank",
    "keep_suffix",
    "lagged_window",
    "minutes_between",
    "month_start",
    "parse_money",
    "parse_ts",
    "reads_as_long",
    "recode",
    "sunday_week",
    "to_long",
    "week_start",
    "weekday",
    "whole_seconds",
]
