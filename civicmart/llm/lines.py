"""Fuzzy deduplication of lines by MinHash.

Equal lines are grouped first. For its signature, a distinct line's runs of eight characters are
hashed and reduced to minima under several hash functions, so lines with and without spaces, in any
script, count from end to end. Lines that agree on three minima at once are candidates, verified by
the Jaccard similarity of all their runs of six characters. Large groups are compared with changing
hubs, and what hubs leave apart by the rarest runs. Verified pairs are joined into components, and
each component keeps its first line, by doc_id and place.

Runs of characters are hashed for many lines at once, in Arrow batches. Spark does the rest with
built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from civicmart.llm.ngram_join import rare_first
from civicmart.llm.shingles import distinct, mixed, numbers
from civicmart.operators.components import connected_components, merged_components
from civicmart.session import written

PERCENT = 80  # Jaccard similarity of the lines' character shingles
WIDTH = 6  # characters of a shingle
LONG = 8  # characters of a signature's shingle: longer than most words, so that common words alone make no candidates
BANDS, ROWS = 10, 3  # 1 in 800 pairs that agree in 80 % of their long shingles is missed
HUBS = 8  # lines of a group that the others are compared with in one turn
CHUNK = 1 << 18  # characters handled at once; a longer line is handled alone
PAIR_BITS = 12  # at most 4096 pairs are compared at once


def _key() -> Column:
    return F.xxhash64("line", F.length("line"))


def _lines(docs: DataFrame) -> DataFrame:
    body = F.split(F.coalesce("text", F.lit("")), "\n")
    return docs.select("doc_id", F.posexplode(body).alias("line_no", "line")).filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))


def _chunks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of up to `most` neighbouring rows, of about CHUNK characters in all."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, before + CHUNK, "right"))), at + most)
        yield at, to
        at = to


def shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the hashes of all runs of `width` characters, line after line, and how many
    each line has. A shorter line is one run."""
    gap = "\0" * width
    points = np.frombuffer((gap.join(lines.to_pylist()) + gap).encode("utf-32-le"), np.uint32).astype(np.uint64)
    value = mixed(points + np.uint64(1))
    runs = sum(value[i : len(value) - width + 1 + i] * f for i, f in enumerate(numbers(width, 8)))
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.maximum(sizes - width + 1, 1)
    starts = np.cumsum(sizes + width) - sizes - width
    places = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return mixed(runs[places]), counts


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line, its other columns and, in place of its text, one number for each band, from the
    smallest hashes in the band's orders."""
    factors = numbers(BANDS * ROWS, 9)
    for batch in batches:
        lines = batch.column("line")
        for at, to in _chunks(pc.utf8_length(lines).to_numpy(zero_copy_only=False), len(lines)):
            hashes, counts = shingles(lines.slice(at, to - at), LONG)
            firsts = np.cumsum(counts) - counts
            least = np.stack([np.minimum.reduceat(hashes * f, firsts) for f in factors], axis=1)
            bands = mixed((least.reshape(-1, BANDS, ROWS) * numbers(ROWS, 10)).sum(axis=2) + numbers(BANDS, 11))
            bounds = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
            others = [c for c in batch.schema.names if c != "line"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(at, to - at) for c in others), pa.ListArray.from_arrays(bounds, pa.array(bands.ravel().view(np.int64)))], [*others, "bands"]
            )


def _signed(lines: DataFrame) -> DataFrame:
    """`lines` with their `bands` in place of their text, which takes several times the room."""
    return lines.mapInArrow(_bands, StructType(lines.drop("line").schema.fields).add("bands", ArrayType(LongType())))


def _groups(signed: DataFrame) -> DataFrame:
    """(g, key): lines that agree on all minima of a band, where there are several."""
    members = signed.select("key", F.explode("bands").alias("g")).repartition("g")
    several = members.groupBy("g").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).filter("lo < hi")
    return members.join(several.select("g"), "g")


def alike(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Whether each line of `one` has similar enough shingles to the line of `other` beside it."""
    n, found = len(one), []
    for lines in (one, other):
        hashes, counts = shingles(lines, WIDTH)
        # The upper bits number the pair, so one sorting serves all pairs.
        pair = np.repeat(np.arange(n, dtype=np.uint64), counts) << np.uint64(64 - PAIR_BITS)
        found.append(distinct(pair | (hashes >> np.uint64(PAIR_BITS))))
    size = lambda x: np.bincount((x >> np.uint64(64 - PAIR_BITS)).astype(np.int64), minlength=n)
    common = size(np.intersect1d(*found, assume_unique=True))
    return 100 * common >= PERCENT * (size(found[0]) + size(found[1]) - common)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        sizes = pc.add(pc.utf8_length(a), pc.utf8_length(b)).to_numpy(zero_copy_only=False)
        for at, to in _chunks(sizes, 1 << PAIR_BITS):
            part = batch.slice(at, to - at)
            yield part.select(["src", "dst"]).filter(pa.array(alike(part.column("a"), part.column("b"))))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) of line keys whose lines (key, line) have similar enough shingles."""
    one = texts.select(F.col("key").alias("src"), F.col("line").alias("a"))
    other = texts.select(F.col("key").alias("dst"), F.col("line").alias("b"))
    near = pairs.join(one, "src").join(other, "dst").select("src", "dst", "a", "b")
    return near.mapInArrow(_compared, "src long, dst long")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each line, and their number."""
    for batch in batches:
        lines = batch.column("line")
        for at, to in _chunks(pc.utf8_length(lines).to_numpy(zero_copy_only=False), len(lines)):
            hashes, counts = shingles(lines.slice(at, to - at), WIDTH)
            items = [distinct(x).view(np.int64) for x in np.split(hashes, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(at, to - at), pa.array(map(len, items), pa.int64()), pa.array(items, pa.list_(pa.int64()))], ["key", "n", "items"]
            )


def _left_apart(groups: DataFrame, parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (src, dst) between lines of large groups that hubs have not connected."""
    placed = groups.join(parts, F.col("key") == F.col("id")).select("g", "key", F.col("component").alias("root"))
    apart = placed.groupBy("g").agg(F.count(F.lit(1)).alias("m"), F.min("root").alias("lo"), F.max("root").alias("hi")).filter(f"m > {HUBS} and lo < hi")
    rest = written(placed.join(apart.select("g"), "g", "left_semi").select("key", "root").distinct())
    items = written(texts.join(rest, "key", "left_semi").mapInArrow(_sets, "key long, n long, items array<long>"))
    return _similar(rare_first(items.select("key", "n").join(rest, "key"), items.select("key", "items")), texts)


def _components(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, component) of the lines in `groups`, linked where they are similar.

    At first each line is compared once, with the smallest one of its groups. In each further turn,
    the lines of a group are compared with its hubs that they are not connected with. Groups of up
    to HUBS lines are so compared in full; larger ones get other hubs in each turn, which keeps the
    work in proportion to their size, until a turn links fewer than one in a hundred of the lines compared.
    Lines that are then still apart are compared with all others that share one of their rarest shingles.
    """
    ids = written(groups.select(F.col("key").alias("id")).distinct())
    nearest = groups.join(groups.groupBy("g").agg(F.min("key").alias("hub")), "g").filter("key != hub").groupBy("key").agg(F.min("hub").alias("hub"))
    tries = written(nearest.select(F.col("hub").alias("src"), F.col("key").alias("dst")))
    tried, turn = tries, 0
    parts = connected_components(ids, written(_similar(tries, texts)))
    while True:
        turn += 1
        placed = groups.join(parts, F.col("key") == F.col("id")).select("g", "key", F.col("component").alias("root"))
        sizes = placed.groupBy("g").agg(F.count(F.lit(1)).alias("m"), F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi")
        placed = placed.join(sizes.select("g", "m"), "g")
        hubs = placed.filter(F.pmod(F.xxhash64("key", F.lit(turn)), F.col("m")) < HUBS).select("g", F.col("key").alias("hub"), F.col("root").alias("other"))
        apart = placed.join(hubs, "g").filter("root != other").select(F.least("key", "hub").alias("src"), F.greatest("key", "hub").alias("dst"))
        tries = written(apart.distinct().join(tried, ["src", "dst"], "left_anti"))
        found = written(_similar(tries, texts))
        tried = tried.union(tries)
        parts = merged_components(parts, found)
        if found.count() * 100 <= tries.count():
            return merged_components(parts, written(_left_apart(groups, parts, texts)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(key, root, copies): the distinct lines of `docs` that have near or exact repeats, where the
    first line of their component stands, and how many lines it has."""
    place = F.struct("doc_id", "line_no")
    each, line = _lines(docs).groupBy(_key().alias("key")), F.any_value("line").alias("line")
    distinct = written(_signed(each.agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"), line)))
    groups = written(_groups(distinct))
    texts = written(each.agg(line).join(groups.select("key").distinct(), "key", "left_semi"))
    parts = _components(groups, texts)
    rows = distinct.select("key", "place", "n").join(parts.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = rows.groupBy("component").agg(F.min("place").alias("root"), F.sum("n").alias("copies")).filter("copies > 1")
    return rows.join(first, "component").select("key", "root", "copies")


def deduplicate(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) for every document: the text without the lines that
    repeat an earlier line, exactly or nearly. Lines without a word are kept and not counted.

    Null texts stay null. `docs` needs a unique doc_id; rows that share one are taken as one
    document each time their lines are looked up, and lose the same lines.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"))
    found = _lines(docs).select("doc_id", "line_no", _key().alias("key")).join(repeated, "key")
    gone = found.filter(F.struct("doc_id", "line_no") != F.col("root")).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    gone = gone.withColumnRenamed("doc_id", "_id")
    out = docs.join(gone, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    parts = F.split("text", "\n")
    removed = F.coalesce(F.size("_gone"), F.lit(0))
    kept = F.array_join(F.filter(parts, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    count = F.coalesce(F.size(F.filter(parts, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))), F.lit(0))
    return out.withColumn("n_lines", count.cast("long")).withColumn("n_removed", removed.cast("long")).withColumn("text", F.when(removed > 0, kept).otherwise(F.col("text"))).drop("_gone")
