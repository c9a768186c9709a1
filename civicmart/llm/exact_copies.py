"""Exact copies of documents, found by progressive refinement.

Texts are grouped by length, then by length and a hash of their first characters, and only texts
that still share both are read in full and hashed. The tables of recurring lengths and beginnings
are small beside the texts, so texts stay where they are scanned until those tables outgrow a
broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.session import written

HEAD = 64  # characters that are compared before whole texts
SHARES = 1000  # a group with more than this part of all rows is split over several tasks


def _joined(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` (row, keys) with the columns of their group (keys, n), if there is one.

    Large groups are split by a part number, which both sides get from the group's size. At most
    SHARES groups are large, so their table can be broadcast.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    parts = F.ceil(F.col("n") * SHARES / F.lit(max(total, 1)))
    sized = groups.withColumn("_parts", parts)
    large = F.broadcast(sized.filter("_parts > 1").select(*keys, "_parts"))
    spread = F.xxhash64("row")
    alone = F.expr(" or ".join(f"{k} is null" for k in keys))  # rows without a key would all meet in one task
    part = F.when(alone, spread).otherwise(F.pmod(spread, F.coalesce("_parts", F.lit(1))))
    rows = rows.join(large, keys, "left").withColumn("_part", part).drop("_parts")
    copies = sized.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return rows.join(copies, [*keys, "_part"], "left").drop("_part")


def find(docs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, the columns of `also`, keep_id, group_size, kept) for every row of `docs`.

    Rows with equal texts are a group; a null text equals an empty one. The row with the largest
    doc_id stays and gives keep_id. Rows that repeat both text and doc_id are all kept or all
    dropped together. A null doc_id stays only in a group without any other.
    """
    text: Column = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("doc_id", *also).alias("row"), text.alias("text"), F.octet_length(text).alias("size"), F.xxhash64(F.substring(text, 1, HEAD)).alias("head"))
    lengths = written(rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("size"))
    heads = rows.select("size", "head").join(lengths, "size", "left_semi").groupBy("size", "head").agg(F.count(F.lit(1)).alias("n"))
    heads = written(heads.filter("n > 1"))
    read = written(_joined(rows, heads, ["size", "head"]).select("row", F.when(F.col("n").isNotNull(), F.sha2("text", 256)).alias("full")))
    groups = read.filter("full is not null").groupBy("full").agg(F.max("row.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    found = _joined(read, written(groups.filter("n > 1")), ["full"])
    keep_id = F.when(F.col("n").isNull(), F.col("row.doc_id")).otherwise(F.col("keep_id"))
    return found.select("row.*", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
