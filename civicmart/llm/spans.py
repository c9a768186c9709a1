"""Positions of pattern matches in whole texts, with built-in functions only.

`regexp_extract_all` returns matches without their positions. Splitting the text at the same
pattern returns what lies between them, so running lengths of both give every position.
Positions count code points from 0; ends are exclusive. Patterns must not match empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 100  # matches
SPAN = "array<struct<start:int,stop:int,found:string,before:string,after:string>>"


def matches(text: Column, pattern: str, applies: Column, context: int = 40) -> Column:
    """Spans of the leftmost non-overlapping matches, with the text up to `context` before and
    one character after each. Texts for which `applies` is false are not searched."""
    none, begins = F.array().cast(SPAN), F.array(F.lit(0))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    # Each step takes one match and the piece before it; the state is the end of the last match.
    # It copies the spans found so far, so matches are taken in blocks, whose begins are found first.

    def step(state: Column, pair: Column) -> Column:
        at = state["end"] + F.length(pair["piece"])
        stop = at + F.length(pair["found"])
        span = F.struct(
            at.alias("start"),
            stop.alias("stop"),
            pair["found"].alias("found"),
            F.right(pair["piece"], F.lit(context)).alias("before"),
            F.left(F.coalesce(pair["next"], F.lit("")), F.lit(1)).alias("after"),
        )
        return F.struct(stop.alias("end"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    pairs = F.filter(
        F.arrays_zip(found.alias("found"), pieces.alias("piece"), F.slice(pieces, 2, 2147483647).alias("next")),
        lambda p: p["found"].isNotNull(),
    )
    def spans(block: Column, begin: Column) -> Column:
        return F.aggregate(block, F.struct(begin.alias("end"), none.alias("spans")), step, lambda s: s["spans"])

    def located(blocks: Column) -> Column:
        size = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["piece"]) + F.length(p["found"]))
        ends = F.aggregate(blocks, begins, lambda known, block: F.concat(known, F.array(F.element_at(known, -1) + size(block))))
        # A list of one is how a value gets a name within an expression.
        return F.flatten(F.flatten(F.transform(F.array(ends), lambda known: F.transform(blocks, lambda block, i: spans(block, F.get(known, i))))))

    cut = lambda all_pairs: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / BLOCK).cast("int")), lambda i: F.slice(all_pairs, i * BLOCK + 1, BLOCK))
    found_spans = F.flatten(F.transform(F.array(pairs), lambda p: F.when(F.size(p) == 0, none).otherwise(F.flatten(F.transform(F.array(cut(p)), located)))))
    return F.when(applies, found_spans).otherwise(none)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of payment card numbers, over a string of digits."""
    figures = F.reverse(F.transform(F.split(number, "(?<=.)(?=.)"), lambda c: F.coalesce(c.try_cast("int"), F.lit(0))))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def joined(spans: Column, kinds: tuple[str, ...]) -> Column:
    """`kind:start:end`, comma-joined, by start and then by the order of `kinds`."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("k"), s["stop"].alias("b"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["a"], s["b"])), ",")
