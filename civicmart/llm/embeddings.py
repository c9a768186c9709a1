"""Near-duplicate embeddings by an epsilon grid order join.

Two vectors of one label link when their cosine is at least a threshold, that is, when their
unit vectors lie within a distance epsilon. Unit vectors are projected on the leading principal
directions of the data and sorted by grid cells of that width; the sequence is cut into blocks
of neighbours. Intervals of the sequence are joined from coarse to fine, and a pair of
intervals is dropped as soon as their bounding boxes lie further apart than epsilon, which a
projection never overstates. The blocks that remain are compared in full, in double precision.

Equal vectors count as one with a multiplicity. A pair of blocks yields one row per linked
vector, with its number of links and one partner to stand for all, so that dense groups never
become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.operators.components import connected_components
from civicmart.session import checkpoint_root

LEAST = 0.93
BLOCK = 256  # vectors
AXES = 8  # leading principal directions kept for the order and the boxes
FAN = 4  # bits: each interval is made of up to 16 of the next finer level


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(size, from, to) of runs of equal vector sizes."""
    cuts = np.flatnonzero(np.diff(sizes)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield int(sizes[a]), int(a), int(b)


def directions(vectors: DataFrame, axes: int = AXES) -> dict[int, np.ndarray]:
    """The leading principal directions of the unit vectors, for each vector size.

    Their second moments are added up over all vectors; only the sums, size x size numbers for
    each vector size, reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, a, b in _runs(batch.column("size").to_numpy()):
                u = _units(_matrix(batch.column("vector").slice(a, b - a).flatten(), size))
                sums[size] = sums.get(size, 0) + u.T @ u
        for size, total in sums.items():
            n = size * size
            yield pa.RecordBatch.from_arrays([pa.array([size] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(total.ravel())], ["size", "at", "value"])

    rows = vectors.select("size", "vector").mapInArrow(run, "size int, at int, value double").groupBy("size", "at").agg(F.sum("value").alias("value")).collect()
    moments: dict[int, np.ndarray] = {}
    for r in rows:
        moments.setdefault(r["size"], np.zeros(r["size"] ** 2))[r["at"]] = r["value"]
    return {n: np.linalg.eigh(m.reshape(n, n))[1][:, ::-1][:, :axes] for n, m in moments.items()}


def _project(axes: dict[int, np.ndarray], width: float):
    """A function over batches that adds each vector's principal coordinates and grid cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, cells = [], []
            for size, a, b in _runs(batch.column("size").to_numpy()):
                p = _units(_matrix(batch.column("vector").slice(a, b - a).flatten(), size)) @ axes[size]
                p = np.pad(p, ((0, 0), (0, AXES - p.shape[1])))
                places += p.tolist()
                cells += np.floor(p / width).astype(int).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "place", "cell"]
            )

    return run


def _gap(one: str, other: str) -> Column:
    """Squared distance of two bounding boxes."""
    apart = lambda lo, hi: F.greatest(lo - hi, F.lit(0.0))
    part = lambda i: F.pow(apart(F.get(f"{one}low", F.lit(i)), F.get(f"{other}high", F.lit(i))) + apart(F.get(f"{other}low", F.lit(i)), F.get(f"{one}high", F.lit(i))), 2)
    return sum((part(i) for i in range(1, AXES)), part(0))


def _box(places: str = "place") -> list[Column]:
    low = F.array(*[F.min(F.get(places, F.lit(i))) for i in range(AXES)])
    high = F.array(*[F.max(F.get(places, F.lit(i))) for i in range(AXES)])
    return [low.alias("low"), high.alias("high")]


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(a, b), a <= b: blocks of one label whose boxes come within epsilon.

    `blocks` has label, size, block, low and high. Each level joins the children of the interval
    pairs that the coarser level left.
    """
    top = blocks.agg(F.max("block")).first()[0] or 0
    levels = range(-(-int(top).bit_length() // FAN) * FAN, -1, -FAN)
    pairs = None
    for shift in levels:
        spans = blocks.groupBy("label", "size", F.shiftright("block", shift).alias("i")).agg(
            F.array(*[F.min(F.get("low", F.lit(i))) for i in range(AXES)]).alias("low"), F.array(*[F.max(F.get("high", F.lit(i))) for i in range(AXES)]).alias("high")
        )
        a = spans.select("label", "size", F.col("i").alias("a"), F.col("low").alias("alow"), F.col("high").alias("ahigh"))
        b = spans.select("label", "size", F.col("i").alias("b"), F.col("low").alias("blow"), F.col("high").alias("bhigh"))
        if pairs is None:
            pairs = a.join(b, ["label", "size"]).filter("a <= b")  # one interval holds a label's whole sequence
        else:
            finer = pairs.select("label", "size", F.col("a").alias("pa"), F.col("b").alias("pb"))
            a = a.withColumn("pa", F.shiftright("a", FAN))
            b = b.withColumn("pb", F.shiftright("b", FAN))
            pairs = finer.join(a, ["label", "size", "pa"]).join(b, ["label", "size", "pb"]).filter("a <= b")
        pairs = pairs.filter(_gap("a", "b") <= epsilon * epsilon * (1 + 1e-9)).select("label", "size", "a", "b")
    return pairs


def _components(linked: np.ndarray, keys: np.ndarray, others: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest key that each row and each column of a table of links is connected to."""
    most = np.iinfo(np.int64).max
    while True:
        before = keys.sum(dtype=object), others.sum(dtype=object)
        keys = np.minimum(keys, np.where(linked, others, most).min(axis=1))
        others = keys if same else np.minimum(others, np.where(linked, keys[:, None], most).min(axis=0))
        if before == (keys.sum(dtype=object), others.sum(dtype=object)):
            return keys, others


def _compare(least: float):
    """A function over a pair of blocks that yields (key, n_links, root) of its linked vectors."""

    def run(table: pa.Table) -> pa.Table:
        rows = []
        for row in table.to_batches():
            for i in range(len(row)):
                size, same = row["size"][i].as_py(), row["a"][i].as_py() == row["b"][i].as_py()
                one, other = (_units(_matrix(row[k][i].values, size)) for k in ("a_vectors", "b_vectors"))
                keys, more, copies, others = (row[k][i].values.to_numpy() for k in ("a_keys", "b_keys", "a_copies", "b_copies"))
                linked = one @ other.T >= least
                if same:
                    np.fill_diagonal(linked, False)
                if linked.any():
                    roots, other_roots = _components(linked, keys, more, same)
                    rows.append((keys, linked @ others, roots))
                    if not same:
                        rows.append((more, linked.T @ copies, other_roots))
        found = [np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.int64) for i in range(3)]
        kept = found[1] > 0
        return pa.table([pa.array(x[kept].astype(np.int64)) for x in found], ["key", "n_links", "root"])

    return run


def near_duplicates(vectors: DataFrame, least: float = LEAST, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    n_links counts the other rows that a row links with directly, component_id is the smallest
    vec_id that links reach, and kept marks the row that stands for its component. Rows without
    a label or a usable vector link with nothing; neither do vectors of different sizes.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    epsilon = float(np.sqrt(2 - 2 * least))
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    rows = rows.withColumn("_fit", usable(F.col("vector")) & F.col("label").isNotNull())
    # Equal vectors of a label share two independent hashes, which stand for them from here on.
    for name in ("_h", "_g"):
        rows = rows.withColumn(name, F.when(F.col("_fit"), F.xxhash64(F.lit(name), "label", "vector")))
    thin = rows.select("vec_id", "_h", "_g")
    classes = (
        rows.filter("_fit")
        .groupBy("_h", "_g")
        .agg(F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("size", F.size("vector"))
        .sortWithinPartitions("size")
        .withColumn("key", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = classes.select("key", "label", "size", "copies", "vector").mapInArrow(
        _project(directions(classes), epsilon), "key long, label int, size int, copies long, vector array<float>, place array<double>, cell array<int>"
    )
    order = ["label", "size", "cell", "key"]
    tagged = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    # The position's upper bits are the partition, the lower 33 the place in it.
    number = F.shiftleft(F.shiftright("_at", 33), 12) + F.floor(F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) / block)
    blocks = (
        tagged.withColumn("block", number.cast("long"))
        .groupBy("label", "size", "block")
        .agg(
            F.collect_list(F.struct("key", "copies", "vector")).alias("members"),
            *_box(),
        )
        .checkpoint(eager=True)
    )
    pairs = near_blocks(blocks.drop("members"), epsilon)
    side = lambda k: blocks.select("label", "size", F.col("block").alias(k), F.flatten("members.vector").alias(f"{k}_vectors"), F.col("members.key").alias(f"{k}_keys"), F.col("members.copies").alias(f"{k}_copies"))
    both = pairs.join(side("a"), ["label", "size", "a"]).join(side("b"), ["label", "size", "b"])
    # Grouped, each pair travels to Python alone, so memory is bounded by two blocks.
    found = both.groupBy("label", "size", "a", "b").applyInArrow(_compare(least), "key long, n_links long, root long").checkpoint(eager=True)
    links = found.groupBy("key").agg(F.sum("n_links").alias("links"))
    linked = connected_components(links.select(F.col("key").alias("id")), found.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    known = (
        classes.select("_h", "_g", "key", "copies", "least_id")
        .join(links, "key", "left")
        .join(linked.withColumnRenamed("id", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(smallest, "component").select("_h", "_g", "copies", "links", "component_id")
    out = thin.join(known, ["_h", "_g"], "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
