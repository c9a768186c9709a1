"""Quality rules kept as a ledger: one bit per failed rule, beside the measurements.

Every rule is evaluated once per document. A policy is a named, versioned choice of rules;
applying one is a bitwise AND with the ledger, so policies can be compared, and rules left
out one at a time, without reading the texts again.

Words are runs of characters other than space and the control characters 9 to 13. All work
is done with built-in functions inside each row, so nothing is shuffled before the ledger
is complete, and a text's repeats are found by sorting its own word windows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words of a window whose repeat counts as repeated text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words")


def rules() -> dict[str, Column]:
    """Failure condition of each rule over the measurements, in bit order.

    A new rule goes to the end, so that older ledgers stay readable.
    """
    n = F.col("n_words")
    return {
        "few_words": n < 20,
        "repeated_windows": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 100 * F.col("n_symbols") > 30 * n,
        "capitals": 100 * F.col("n_upper") > 40 * F.col("word_chars"),
        "one_word_over_and_over": (n >= 20) & (100 * F.col("n_distinct_words") < 5 * n) & (F.col("n_distinct_words") < 20),
        "long_words": F.col("word_chars") > 40 * n,
    }


#: Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": ("few_words", "repeated_windows", "symbols", "capitals", "one_word_over_and_over", "long_words"),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measurement columns added (replacing columns of those names); a null
    text counts as empty.

    n_repeat_words counts the words lying in any window of eight words that occurs at least
    twice in the text, the first occurrence included. n_dup_lines counts lines that hold a
    word and equal an earlier line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.length
    docs = docs.drop(*MEASURES)
    out = docs.withColumn("_words", F.filter(F.split(body, GAP), lambda w: w != ""))
    out = out.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    out = out.withColumn("n_words", F.size("_words"))
    spans = F.transform("_hashes", lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]))
    out = out.withColumn("_windows", F.slice(spans, 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Sorting (window, position) pairs puts equal windows side by side.
    out = out.withColumn(
        "_sorted",
        F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    same = lambda x, k: F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False))
    out = out.withColumn(
        "_repeated",
        F.sort_array(F.transform(F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])),
    )
    # Each repeated window adds the words up to the next repeated window, eight at most.
    added = F.transform("_repeated", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_repeated", k + 1) - p, F.lit(WINDOW))))
    found = {
        "n_words": F.col("n_words"),
        "word_chars": size(F.array_join("_words", "")),
        "n_symbols": size(F.regexp_replace(body, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0), lambda a, x: a + x), F.lit(0)),
        "n_upper": size(F.regexp_replace(body, r"\P{Lu}+", "")),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
    }
    # inline() keeps later filters on the measurements above this step; pushed below it, they
    # would repeat the whole computation for each mention.
    row = F.struct(*[value.cast("long").alias(name) for name, value in found.items()])
    return out.select(*docs.columns, F.inline(F.array(row)))


def mask(names: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in names)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measurements and `failed_rules`, a long with one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for i, failed in enumerate(rules().values()):
        bits = bits + F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return measure(docs, text).withColumn("failed_rules", bits)


def passes(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> Column:
    """True for the ledger rows that fail none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policies[policy]))) == 0


def ablation(rows: DataFrame, policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """(rule, n_failed, n_only): documents failing each rule of a policy, and those that only
    this rule rejects, which leaving it out would keep. One pass over the ledger."""
    chosen = policies[policy]
    within = F.col("failed_rules").bitwiseAND(F.lit(mask(chosen)))
    counts = []
    for name in chosen:
        bit = mask([name])
        counts.append(F.count_if(within.bitwiseAND(F.lit(bit)) != 0).alias(f"{name}_failed"))
        counts.append(F.count_if(within == bit).alias(f"{name}_only"))
    each = [F.struct(F.lit(n).alias("rule"), F.col(f"{n}_failed").alias("n_failed"), F.col(f"{n}_only").alias("n_only")) for n in chosen]
    return rows.agg(*counts).select(F.explode(F.array(*each)).alias("r")).select("r.*")
