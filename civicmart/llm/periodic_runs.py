"""Runs of words that repeat with a period, as generated or badly scraped text has them.

A word that occurred `lag` words earlier lies on the diagonal of that lag. Reading on, each word
whose earlier occurrence has the same lag makes the diagonal's match one longer; when the match
ends, it is a run if it lasted for enough periods.

Frequent words occur on very many diagonals. So the same is done for windows of 1, 2, 4, ... words,
each of which looks for the periods between half its width and its width. In a run of such a
period, the latest occurrence of a window is always exactly one period back, so that a single
diagonal is active at a time and no other needs to be followed. Windows that no longer recur end
the search, which for ordinary text happens after a few words.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

LEAST_WORDS = 6
LEAST_PERIODS = 4

Run = tuple[int, int, int]  # first word, number of words, period


def _followed(places: list[int], lags: list[int], width: int) -> list[Run]:
    """Runs on the diagonals of windows that stand at `places` and occurred `lags` words earlier."""
    found: list[Run] = []
    active, matched, last = 0, 0, -1
    for place, lag in zip([*places, -1], [*lags, 0]):  # the last pair ends the last diagonal
        if lag == active and place == last + 1:
            matched += 1
        else:
            length = active + matched + width - 1
            if active and length >= max(LEAST_WORDS, LEAST_PERIODS * active):
                found.append((last + width - length, length, active))
            active, matched = lag, 1
        last = place
    return found


def runs(words: list[bytes]) -> list[Run]:
    """All maximal runs of the smallest period, by first word and period."""
    first: dict[bytes, int] = {}
    windows = np.fromiter(map(first.setdefault, words, itertools.count()), np.int64, len(words))
    found, width = [], 1
    while LEAST_PERIODS * (width // 2 + 1) <= len(words):
        order = np.argsort(windows, kind="stable")
        again = np.diff(windows[order]) == 0
        if not again.any():
            break
        lags = np.zeros(len(windows), np.int64)
        lags[order[1:][again]] = np.diff(order)[again]
        places = np.flatnonzero((lags > width // 2) & (lags <= width))
        found += _followed(places.tolist(), lags[places].tolist(), width)
        names = np.empty(len(windows), np.int64)
        names[order] = np.cumsum(np.append(0, ~again))
        windows = names[:-width] * len(words) + names[width:]
        width *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[Run]) -> bytes:
    """The words, joined by spaces, without those that a run has after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(itertools.compress(words, (np.cumsum(edges[:-1]) == 0).tolist()) if found else words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(texts: pa.Array) -> pa.Array:
    all_runs, collapsed = [], []
    for text in texts:
        words = text.as_py().split()  # splits bytes at the space and the control characters 9 to 13
        found = runs(words)
        all_runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
        collapsed.append(collapse(words, found))
    return pa.StructArray.from_arrays([pa.array(all_runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary())], ["runs", "text"])


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for every row of `docs` (doc_id, text).

    `runs` lists each run's first word (from 0), number of words and period. `text` has the words
    joined by spaces, without the repeats. A null text has no words.
    """
    scan = arrow_udf(_find, "struct<runs:array<struct<start:long,length:long,period:long>>,text:binary>")
    found = docs.select("doc_id", scan(F.coalesce("text", F.lit("")).cast("binary")).alias("_found"))
    return found.select("doc_id", "_found.runs", F.col("_found.text").cast("string").alias("text"))


def digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equally long ones the first, then the
    one of the smallest period), and hashes of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return find(docs).withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
