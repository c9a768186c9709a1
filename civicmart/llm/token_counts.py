"""Token counts of the documents in flat token files, found by scanning for separators.

A token file holds token ids of fixed width one after another, with an end-of-document id after
each document and no index. Files are read in blocks by byte range, so one huge file is spread
over the cluster like many small ones. Each block is searched at once for the separator; a
running maximum over the blocks' last separators then tells where the document began that a
block's first separator ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.session import written

BLOCK = 1 << 20  # tokens


def _separators(width: str, end_id: int):
    """A function over batches of blocks (file, block, begin, stop) that finds their separators."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = pyarrow.fs.FileSystem.from_uri(row["file"])
                size = np.dtype(width).itemsize
                with store.open_input_file(path) as file:
                    data = file.read_at((row["stop"] - row["begin"]) * size, row["begin"] * size)
                ends = np.flatnonzero(np.frombuffer(data, width) == end_id) + row["begin"]
                yield pa.RecordBatch.from_pylist(
                    [row | {"ends": ends.tolist()}],
                    pa.schema([("file", pa.string()), ("block", pa.int64()), ("begin", pa.int64()), ("stop", pa.int64()), ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))]),
                )

    return run


def count(spark: SparkSession, folder: str, end_id: int, width: str = "<u2", block: int = BLOCK) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document of the files in `folder`.

    Documents are numbered from 0 in each file; `start` and `n_tokens` count tokens, without
    the separator. Separators in a row mean empty documents. Tokens after the last separator
    are a document with `ended` false. Empty files and a trailing part of a token are ignored.
    """
    size = np.dtype(width).itemsize
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / size).alias("tokens"))
    first = F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block))
    blocks = (
        files.filter("tokens > 0")
        .withColumn("block", F.explode(first))
        .select("file", "block", (F.col("block") * block).alias("begin"), F.least((F.col("block") + 1) * block, "tokens").alias("stop"), "tokens")
        .repartition("file", "block")
    )
    found = written(blocks.mapInArrow(_separators(width, end_id), "file string, block long, begin long, stop long, tokens long, ends array<long>"))
    # The running values need one short row for each block, so that a huge file stays spread over its blocks.
    last = F.try_element_at("ends", F.lit(-1))
    short = found.select("file", "block", last.alias("_last"), F.size("ends").alias("_n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = short.select(
        "file", "block",
        F.coalesce(F.max("_last").over(before) + 1, F.lit(0)).alias("_after"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_seen"),
    )
    placed = found.join(carried, ["file", "block"]).withColumn("_tail", F.coalesce(last + 1, F.col("_after")))
    start = lambda i: F.coalesce(F.get("ends", i - 1) + 1, F.col("_after"))
    each = F.transform("ends", lambda e, i: F.struct((F.col("_seen") + i).alias("document"), start(i).alias("start"), e.alias("end"), F.lit(True).alias("ended")))
    rest = F.struct((F.col("_seen") + F.size("ends")).alias("document"), F.col("_tail").alias("start"), F.col("tokens").alias("end"), F.lit(False).alias("ended"))
    left = (F.col("stop") == F.col("tokens")) & (F.col("_tail") < F.col("tokens"))
    rows = placed.select("file", F.explode(F.when(left, F.concat(each, F.array(rest))).otherwise(each)).alias("d"))
    return rows.select("file", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), "d.ended")
