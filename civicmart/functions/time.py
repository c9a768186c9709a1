"""Timestamp parsing and duration arithmetic on zone-less timestamps.

All parsed values are TIMESTAMP_NTZ, so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then 'T' or a space, then a time with an optional fraction.
_DATE_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\\z"
# The same, or a date alone (read as midnight).
_DATE_TIME_OR_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str, date_alone: bool = True) -> Column:
    """Zone-less timestamp text as TIMESTAMP_NTZ; impossible dates and other text give NULL.

    With date_alone=True a bare 'YYYY-MM-DD' means midnight; otherwise it gives NULL.
    """
    c = _c(c)
    pattern = _DATE_TIME_OR_DATE if date_alone else _DATE_TIME
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end, with their fraction.

    Zone-less timestamps are subtracted as they stand, so that clock changes of the session's
    time zone play no part.
    """
    gap = _c(end) - _c(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return exact_seconds(start, end).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds over 60, rounded half away from zero (29 s is 0, 30 s is 1, -30 s is -1).

    NULL unless both ends are present. Integer arithmetic only.
    """
    s = whole_seconds(start, end)
    return F.signum(s).cast("bigint") * F.floor((F.abs(s) + F.lit(30)) / F.lit(60)).cast("bigint")


def weekday(d: Column | str) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(_c(d))


def sunday_week(d: Column | str) -> Column:
    """Week of the year 0-53, weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _c(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the day."""
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def month_start(d: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(F.to_date(_c(d)), "month")


def lagged_window(as_of: Column | str, from_hours: int = 48, to_hours: int = 24) -> tuple[Column, Column]:
    """The (start, end) bounds from_hours and to_hours before the zone-less `as_of`, cut to whole seconds."""
    # Without date_trunc, which goes through the session's time zone and its clock changes.
    t = _c(as_of)
    t = t - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), t) % 1)
    return t - F.make_dt_interval(hours=F.lit(from_hours)), t - F.make_dt_interval(hours=F.lit(to_hours))
