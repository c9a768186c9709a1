"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or ''. A single space is not blank."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def fold_key(c: Column | str) -> Column:
    """Comparison key that ignores case and accents but keeps trailing spaces.

    Accents are stripped with commons-lang3 (shipped with Spark), and only for values that
    hold non-ASCII characters; the result is upper-cased. The key is a plain binary string,
    so joins on it can use broadcast hash joins, which collated strings cannot. The
    reflection call is non-deterministic to Catalyst, so project the key into a column
    before joining or grouping on it.
    """
    c = _c(c)
    stripped = F.call_function(
        "java_method",
        F.lit("org.apache.commons.lang3.StringUtils"),
        F.lit("stripAccents"),
        c,
    )
    return F.upper(F.when(c.rlike("[^\\x00-\\x7F]"), stripped).otherwise(c))


def cut(c: Column | str, width: int | None) -> Column:
    """First `width` characters of the text (no-op when width is None)."""
    c = _c(c)
    if width is None:
        return c
    return F.substring(c, 1, width)


def reads_as_long(c: Column | str) -> Column:
    """The text as a 64-bit integer after trimming spaces, else NULL.

    Accepts an optional sign and decimal digits only; overflow gives NULL.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


to_long = reads_as_long


def borough_norm(c: Column | str) -> Column:
    """Borough trimmed and upper-cased; NULL and '' give NULL."""
    t = F.upper(F.trim(_c(c)))
    return F.when(_c(c).isNull() | (t == F.lit("")), F.lit(None).cast("string")).otherwise(t)


def parse_money(c: Column | str) -> Column:
    """Income text such as '$72,500' as decimal(12,2); 'N/A', '' and '$250,000+' give NULL."""
    t = F.regexp_replace(_c(c), "[$,]", "")
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), t.try_cast("decimal(12,2)"))


def drop_suffix(c: Column | str, n: int = 6) -> Column:
    """The text without its last n characters; '' when none are left."""
    c = _c(c)
    return F.substring(c, 1, F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def keep_suffix(c: Column | str, n: int = 5) -> Column:
    """The last n characters of the text (all of it when shorter)."""
    c = _c(c)
    return F.when(F.length(c) <= F.lit(n), c).otherwise(F.substring(c, -n, n))


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Whole-value replacement: values found in `mapping` are replaced, others kept."""
    c = _c(c)
    if not mapping:
        return c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)
