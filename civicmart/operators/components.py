"""Connected components of a graph held as DataFrames.

Labels start as each node's own id and shrink to the smallest id reachable: every round
takes the smallest neighbour label (a partial aggregation per node), then jumps each label
to its label's label, which roughly halves path lengths. Each round is written as a table, so the
lineage stays one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.session import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest node id of each node's component.

    `nodes` has column `id`; `edges` has `src` and `dst` (undirected). Ids must be
    comparable (numbers or strings).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adj = written(both.filter(F.col("src") != F.col("dst")).distinct())
    labels = written(nodes.select("id").distinct().withColumn("component", F.col("id")))
    while True:
        offered = adj.join(labels.select(F.col("id").alias("dst"), F.col("component").alias("_l")), "dst").groupBy("src").agg(
            F.min("_l").alias("_offer")
        )
        stepped = labels.join(offered, labels.id == offered.src, "left").select(
            "id", F.col("component").alias("_old"), F.least("component", F.coalesce("_offer", "component")).alias("component")
        )
        jumped = stepped.alias("a").join(
            stepped.select(F.col("id").alias("_lid"), F.col("component").alias("_ll")), F.col("a.component") == F.col("_lid"), "left"
        ).select("id", "_old", F.least("component", F.coalesce("_ll", "component")).alias("component"))
        jumped = written(jumped)
        labels = jumped.select("id", "component")
        if jumped.filter(F.col("component") != F.col("_old")).isEmpty():
            return labels


def merged_components(parts: DataFrame, links: DataFrame) -> DataFrame:
    """`parts` (id, component) with the components that `links` (src, dst) connect made one."""
    end = lambda name, part: parts.select(F.col("id").alias(name), F.col("component").alias(part))
    ends = links.join(end("src", "a"), "src").join(end("dst", "b"), "dst").filter("a != b")
    across = written(ends.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    nodes = across.select(F.col("src").alias("id")).union(across.select("dst"))
    moved = connected_components(nodes, across).select(F.col("id").alias("component"), F.col("component").alias("_to"))
    return written(parts.join(moved, "component", "left").select("id", F.coalesce("_to", "component").alias("component")))
