"""Similarity join of documents on the Jaccard similarity of their word shingles.

Every pseudo-random order of all shingles gives each set a first element, and two sets share it
with a probability equal to their similarity. A pair is a candidate when it shares the first
elements under four orders at once; 40 such groups of orders find a pair of similarity 0.8 with
a chance of a miss of 1 in a billion, and more similar pairs with less. Unrelated documents that
have a passage in common hardly ever agree on four orders, however frequent the passage. Candidates
are then verified on the full sets.

Equal sets are one node. Elements that only one candidate has bound its similarity to all others,
which rules out most pairs of heavily edited copies without comparing them. In each group of
candidates, members are first compared with the copy that has the fewest such elements, which
connects most groups, and then with changing hubs of other components. Before a pair is verified,
its sets must also have the same first elements under enough of 1,024 further orders, of which a
sketch keeps one bit each. Sets that are still apart are put in one more order, the rarest elements
first, where heavily edited copies begin with elements of their own edits and hardly ever meet.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.shingles import mixed, numbers, sets
from civicmart.operators.components import connected_components, merged_components
from civicmart.session import written

PERCENT = 80
GROUPS, ORDERS = 40, 4
SKETCH = 1024  # orders of a sketch
# Sets of similarity 0.8 differ in 102 of 1024 bits on average, with a standard deviation of 10.
MOST_APART = 160
HUBS = 16  # members of a group that the others are compared with in one turn


def first_elements(items: np.ndarray) -> np.ndarray:
    """One number for each group of orders, from the set's first elements under them."""
    factors = numbers(GROUPS * ORDERS, 4)[:, None]
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(items), 4096):  # bounds the memory for very long texts
        least = np.minimum(least, (items[at : at + 4096] * factors).min(axis=1))
    part = (least.reshape(GROUPS, ORDERS) * numbers(ORDERS, 5)).sum(axis=1)
    return mixed(part + numbers(GROUPS, 6))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, groups = [], [], []
        for items in sets(batch.column("text")):
            sizes.append(len(items))
            keys.append(int(mixed(items).sum(dtype=np.uint64).astype(np.int64)) if len(items) else None)
            groups.append(first_elements(items).view(np.int64) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(groups, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "key", "groups"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            items = list(sets(part.column("text")))
            keys = [int(mixed(x).sum(dtype=np.uint64).astype(np.int64)) for x in items]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(keys, pa.int64()), pa.array([x.view(np.int64) for x in items], pa.list_(pa.int64()))], ["key", "found", "items"]
            )


def sketch(items: np.ndarray) -> np.ndarray:
    """One bit of the set's first element under each of many orders, packed into 64-bit numbers.

    Sets with another first element differ in every other bit."""
    factors = numbers(SKETCH, 7)[:, None]
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 512):
        least = np.minimum(least, (items[at : at + 512] * factors).min(axis=1))
    return np.packbits((mixed(least) & np.uint64(1)).astype(bool)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [sketch(np.asarray(x.values).view(np.uint64)) for x in batch.column("items")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits, pa.list_(pa.int64()))], ["key", "bits"])


def _alike() -> Column:
    """Whether `bits` and `other_bits` agree under enough orders for sets of similarity 0.8."""
    apart = [F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(SKETCH // 64)]
    return functools.reduce(Column.__add__, apart) <= MOST_APART


def _own_elements(items: DataFrame) -> DataFrame:
    """(key, own): how many elements of a set no other set has, where there are any."""
    each = items.select("key", F.explode("items").alias("element"))
    single = each.groupBy("element").agg(F.count(F.lit(1)).alias("sets"), F.min("key").alias("key")).filter("sets = 1")
    return single.groupBy("key").agg(F.count(F.lit(1)).alias("own"))


def _may_link(n: Column, shared: Column, m: Column, other_shared: Column) -> Column:
    """Whether sets of sizes n and m can be similar enough, given how many of their elements
    occur in other sets at all: they have at most the smaller of these numbers in common."""
    common = F.least(shared, other_shared)
    return 100 * common >= PERCENT * (n + m - common)


def _verified(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose sets are similar enough."""
    one = items.select(F.col("key").alias("src"), F.col("items").alias("a"))
    other = items.select(F.col("key").alias("dst"), F.col("items").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    both = F.size("a") + F.size("b")
    return pairs.join(one, "src").join(other, "dst").filter(100 * common >= PERCENT * (both - common)).select("src", "dst")


def _sketched(keys: DataFrame, items: DataFrame) -> DataFrame:
    """(key, bits) for the distinct `keys`."""
    return items.join(keys.select("key").distinct(), "key").select("key", "items").mapInArrow(_sketches, "key long, bits array<long>")


def rare_first(members: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (src, dst) across roots of `members` (key, n, root) that can be similar enough.

    Each set is ordered by how many members have an element, the rarest first. If the first element
    that two sets share stands at place i of one, they have at most its n - i last ones in common.
    Elements of a single member come first and are never shared, so only the others are put in order.
    """
    elements = items.join(members, "key").select("key", "n", "root", F.explode("items").alias("element"))
    counts = elements.groupBy("element").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    order = F.sort_array(F.collect_list(F.struct("sets", "element")))
    ordered = elements.join(counts, "element").groupBy("key", "n", "root").agg(order.alias("order")).select("key", "n", "root", F.size("order").alias("m"), F.posexplode("order").alias("i", "at"))
    starts = ordered.select("key", "n", "root", (F.col("m") - F.col("i")).cast("long").alias("shared"), "at.element").filter(f"100 * shared >= {PERCENT} * n")
    starts = written(starts)
    least = starts.groupBy("element").agg(F.min("n").alias("least"))
    able = starts.join(least, "element").filter(_may_link(F.col("n"), F.col("shared"), F.col("least"), F.col("shared"))).drop("least")
    several = able.groupBy("element").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi").select("element")
    able = written(able.join(several, "element"))
    able = written(able.join(_sketched(able, items), "key"))
    other = able.select("element", F.col("key").alias("dst"), F.col("n").alias("m"), F.col("shared").alias("other_shared"), F.col("root").alias("other"), F.col("bits").alias("other_bits"))
    fits = _may_link(F.col("n"), F.col("shared"), F.col("m"), F.col("other_shared"))
    return able.join(other, "element").filter((F.col("root") < F.col("other")) & fits & _alike()).select(F.col("key").alias("src"), "dst").distinct()


def _with_best_hub(placed: DataFrame) -> DataFrame:
    """Pairs of each member with one hub: of its groups' members, the one with the fewest elements
    of its own, which is what copies of one text differ by."""
    hub = F.struct((1 - F.col("shared") / F.col("n")).alias("rank"), "key", "n", "shared")
    near = placed.join(placed.groupBy("g").agg(F.min(hub).alias("hub")), "g").filter(F.col("key") != F.col("hub.key"))
    near = near.filter(_may_link(F.col("n"), F.col("shared"), F.col("hub.n"), F.col("hub.shared")))
    return near.groupBy("key").agg(F.min("hub").alias("hub")).select("key", F.col("hub.key").alias("dst"))


def _with_hubs(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs of members with about HUBS others of each group that they are not connected with and
    whose sketches agree. Other hubs serve in each turn."""
    sizes = placed.groupBy("g").agg(F.count(F.lit(1)).alias("m"), F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi")
    apart = placed.join(sizes.select("g", "m"), "g")
    chosen = apart.filter(F.pmod(F.xxhash64("key", F.lit(turn)), F.col("m")) < HUBS)
    hubs = chosen.select("g", F.col("key").alias("dst"), F.col("root").alias("other"), F.col("bits").alias("other_bits"))
    return apart.join(hubs, "g").filter((F.col("root") != F.col("other")) & _alike()).select("key", "dst")


def _links(grouped: DataFrame, items: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all similar sets of each group (g, key, n, shared).

    Each member is first compared with the best hub of its groups, and then, in turns, with more
    hubs that it is not connected with. Groups of up to HUBS members are so compared in full. When
    a turn links few members, all sets that are still apart are compared by their rarest elements.
    """
    parts = written(grouped.select(F.col("key").alias("id"), F.col("key").alias("component")).distinct())
    found, turn = [], 0
    while True:
        placed = grouped.join(parts.select(F.col("id").alias("key"), F.col("component").alias("root")), "key")
        tries = _with_hubs(placed, turn) if turn else _with_best_hub(placed)
        links = written(_verified(tries.select(F.least("key", "dst").alias("src"), F.greatest("key", "dst").alias("dst")).distinct(), items))
        found.append(links)
        parts = merged_components(parts, links)
        if turn and 20 * links.count() <= parts.count():
            break
        if not turn:
            grouped = written(grouped.join(_sketched(grouped, items), "key"))
        turn += 1
    members = grouped.select("key", "n").distinct().join(parts.select(F.col("id").alias("key"), F.col("component").alias("root")), "key")
    found.append(written(_verified(rare_first(members, items), items)))
    return functools.reduce(DataFrame.union, found)


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach. Rows without words link with nothing.
    Rows may repeat a doc_id; rows with a null doc_id take part and never name a component that
    has other rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = written(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, key long, groups array<long>"))
    nodes = rows.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))

    members = rows.filter("key is not null").select("key", F.col("n_shingles").alias("n"), F.explode("groups").alias("g"))
    ends = members.groupBy("g").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).filter("lo < hi")
    grouped = written(members.join(ends.select("g"), "g").distinct())

    needed = grouped.select("key").distinct().join(nodes, "key").select("key", F.col("doc_id").alias("_id"))
    texts = docs.join(needed, F.col("doc_id").eqNullSafe(F.col("_id"))).select("key", "text")
    # A repeated doc_id may bring other texts along, whose sets have other keys.
    items = written(texts.mapInArrow(_full_sets, "key long, found long, items array<long>").filter("key = found").dropDuplicates(["key"]).select("key", "items"))

    shared = F.col("n") - F.coalesce("own", F.lit(0))
    grouped = grouped.join(_own_elements(items), "key", "left").select("g", "key", "n", shared.alias("shared"))
    least = grouped.groupBy("g").agg(F.min("n").alias("least"))
    # A set with too many elements of its own can link with none of a group, not even the smallest.
    grouped = written(grouped.join(least, "g").filter(_may_link(F.col("n"), F.col("shared"), F.col("least"), F.col("shared"))).drop("least"))

    links = _links(grouped, items)
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    final = connected_components(linked, links).select(F.col("id").alias("key"), F.col("component").alias("root"))

    homes = nodes.join(final, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = homes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = homes.join(smallest, "root").select("key", "component_id")
    return rows.select("doc_id", "n_shingles", "key").join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
