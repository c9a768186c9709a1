"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled sample text recognises every substring of
that text. A document is parsed greedily into the longest phrases that the automaton knows; the
closer the languages, the fewer phrases. The number of phrases times the bits needed to point
into the sample estimates the cross-entropy, and the language with the least wins.

Documents are cut into lanes of fixed length that step through the automata side by side, so
that a long document costs no more than many short ones of the same total length. Phrases end
where a lane ends, for all languages alike.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from civicmart.llm.codepoints import LETTER, chunks, classes
from civicmart.llm.models import kept

SAMPLE_TEXTS = 60  # labelled texts per language that the automata are built from
SAMPLE_CHARS = 500  # code points taken of each
LANE = 256  # code points parsed in one go
UNKNOWN = "und"

Sample = tuple[tuple[str, str], ...]  # (language, text), by language


def sample(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Sample:
    """A bounded sample of the labelled rows: for each language, the distinct texts with the
    smallest hashes, so that copies count once. Rows without text or language are left out."""
    rows = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).withColumn("_h", F.xxhash64("text"))
    # Longer texts first: very short ones may hold one word only.
    each = rows.groupBy("lang", "_h").agg(F.max(F.length("text") >= chars).alias("_long"))
    best = each.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("_long"), "_h"))).filter(F.col("_n") <= texts)
    hashes = [r["_h"] for r in best.select("_h").collect()]
    chosen = rows.filter(F.col("_h").isin(hashes)).groupBy("lang", "_h").agg(F.min(F.left("text", F.lit(chars))).alias("text")).collect()
    joined: dict[str, list[tuple[int, str]]] = {}
    for r in chosen:
        joined.setdefault(r["lang"], []).append((r["_h"], r["text"]))
    return tuple((lang, " ".join(t for _, t in sorted(parts))) for lang, parts in sorted(joined.items()))


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """next[state, symbol] of the automaton of all substrings of `text`, -1 where none goes on."""
    n = len(text)
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = twin
                    at = link[at]
                link[to] = link[new] = twin
        last = new
    table = np.full((len(moves), symbols), -1, np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    assert len(moves) <= 2 * n + 1
    return table


class Parser:
    """The automata of all languages in one table, and the symbols that stand for code points."""

    def __init__(self, texts: Sample):
        self.languages = [lang for lang, _ in texts]
        codes = [np.frombuffer(t.lower().encode("utf-32-le"), np.uint32) for _, t in texts]
        # Symbol 0 fills lanes up, 1 is any code point but a letter, 2 a letter of no sample.
        letters = np.unique(np.concatenate([c[classes()[c] == LETTER] for c in codes] or [np.zeros(0, np.uint32)]))
        self.symbols = np.where(classes() == LETTER, 2, 1).astype(np.int32)
        self.symbols[letters] = np.arange(3, 3 + len(letters))
        self.width = 3 + len(letters)
        tables, self.roots, self.bits, base = [], [], [], 0
        for c in codes:
            table = suffix_automaton(self.symbols[c], self.width)
            table[table >= 0] += base
            table[:, 0] = np.arange(base, base + len(table))
            tables.append(table)
            self.roots.append(base)
            self.bits.append(np.log2(len(c) + 2))
            base += len(table)
        self.table = np.concatenate(tables) if tables else np.zeros((0, self.width), np.int32)
        # After a failed step the phrase restarts with the same symbol, or at the root.
        self.restart = [np.where(self.table[r] < 0, r, self.table[r]) for r in self.roots]

    def phrases(self, symbols: np.ndarray, lanes: int) -> np.ndarray:
        """[language, lane]: phrases that each lane of `symbols` is parsed into."""
        steps = symbols.reshape(lanes, LANE).T.copy()
        counts = np.empty((len(self.roots), lanes), np.int32)
        flat = self.table.ravel()
        for k, root in enumerate(self.roots):
            restart, state, count = self.restart[k], np.full(lanes, root, np.int32), np.ones(lanes, np.int32)
            for step in steps:
                to = flat[state * self.width + step]
                failed = to < 0
                count += failed
                state = np.where(failed, restart[step], to)
            counts[k] = count
        return counts

    def predict(self, texts: pa.Array) -> pa.Array:
        """(lang, score) of each text; score is the winner's share of the likelihoods."""
        names, scores = [], []
        for part in chunks(texts):
            sizes = np.diff(part.bounds)
            kind = classes()[part.codes] == LETTER
            letters = np.diff(np.concatenate([[0], np.cumsum(kind)])[part.bounds])
            low = _lower(part.codes)
            lanes = -(-sizes // LANE)
            ends = np.cumsum(lanes)
            symbols = np.zeros(int(ends[-1]) * LANE, np.int32)
            shift = np.repeat((ends - lanes) * LANE - part.bounds[:-1], sizes)
            symbols[np.arange(len(low)) + shift] = self.symbols[low]
            counts = self.phrases(symbols, int(ends[-1]))
            total = np.concatenate([np.zeros((len(counts), 1)), np.cumsum(counts, axis=1)], axis=1)
            cost = (total[:, ends] - total[:, ends - lanes]) * np.array(self.bits)[:, None]
            for i, n in enumerate(letters.tolist()):
                if not n or not self.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(cost[:, i].argmin())
                    names.append(self.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(cost[best, i] - cost[:, i], -60)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


@functools.cache
def _lower_table() -> np.ndarray:
    """The lower-case code point of every code point whose lower case is a single one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(classes() == LETTER).tolist():
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


def _lower(codes: np.ndarray) -> np.ndarray:
    return _lower_table()[codes]


def parser(texts: Sample) -> Parser:
    """This process's automata for a sample, kept from task to task."""
    return kept(("parser", texts), lambda: Parser(texts))


def predict(text: Column, texts: Sample) -> Column:
    """(lang, score) of a text; `und` with score 0 for a null text or one without a letter."""
    shared = tuple(texts)
    run = lambda batch: parser(shared).predict(batch)
    return arrow_udf(run, "struct<lang:string,score:double>")(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """`docs` with held_out, lang_pred and score, learned from the labelled rows not held out."""
    texts = sample(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    out = docs.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("_found", predict(F.col("text"), texts))
    return out.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
