"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a target of words by its weight, never above a multiple of its own size; what
a full source cannot take is shared among the others by weight. The source's schedule says how
its demand is spread over training time. Integrating the schedule gives the cumulative demand;
inverting that turns a document's place in its source into a position in training.

Documents stand in their source in the order of a hash. The hash's range is cut into slots;
only each slot's words are added up across the cluster, so placing a document needs one row
per source and no sorting, and one source may hold most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # given to the sources in turn, by code point, null last
SHARE = 1.5  # words to take, as a share of all words
MOST = 2  # times that a document may be taken at most
SLOTS = 256  # per source; a source's total is off by at most one slot's words

#: Relative demand in equal phases of training, one schedule per weight: the main sources fade
#: out, the others come in later.
SCHEDULES = ((1.25, 1.0, 0.75), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))


def words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, GAP), lambda w: w != "")), F.lit(0)).cast("long")


def _place() -> tuple[Column, Column]:
    """A document's slot, and how far into it the document stands (0 to 1)."""
    seed = F.xxhash64("doc_id", F.lit("place in source"))
    return F.pmod(seed, F.lit(SLOTS)).cast("int"), F.pmod(F.shiftright(seed, 8), F.lit(1 << 30)) / F.lit(float(1 << 30))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """`sizes` (source, source_size; one row per source) with weight and target.

    The level L where the sum of min(weight * L, most * size) meets the total is found by going
    through the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    fills = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    rank = F.row_number().over(by_name) - 1
    cap = F.col("source_size") * most
    out = (
        sizes.withColumn("_class", (rank % len(weights)).cast("int"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("_class") + 1))
        .withColumn("_ratio", cap / F.col("weight"))
        .withColumn("_filled", F.coalesce(F.sum(cap).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_open", F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everything) * share - F.col("_filled")) / F.col("_open"))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
    )
    target = F.least(F.col("weight") * F.coalesce("_level", F.lit(float("inf"))), cap.cast("double"))
    return out.withColumn("target", target).select("source", "source_size", "weight", "target", "_class")


def position(demand: Column, schedule: Column) -> Column:
    """Training time (0 to 1) at which a source's cumulative demand reaches a share of its total.

    `schedule` holds the demand's weights in equal phases; its running sum is the integral, and
    within a phase the demand grows evenly."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("time"))

    def phase(state: Column, w: Column) -> Column:
        part = F.when(w > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (demand * total - state["sum"]) / w))).otherwise(
            F.when(demand * total > state["sum"], 1.0).otherwise(0.0)
        )
        return F.struct((state["sum"] + w).alias("sum"), (state["time"] + part).alias("time"))

    return F.aggregate(schedule, start, phase, lambda s: s["time"] / F.size(schedule))


def mix(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with size, source_size, target, taken and positions.

    `positions` has the training time of each time the document is taken (none to MOST times);
    `taken` is its words times that number. The choice depends only on doc_id, source and sizes.
    Documents without words are taken as their place falls, and add nothing. Columns of these
    names in `docs` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "positions")
    slot, depth = _place()
    # The documents' columns travel as one value, which no column of the plan can clash with.
    sized = docs.select(F.struct(*docs.columns).alias("_row"), "source", words(F.col(text)).alias("size"), slot.alias("_slot"), depth.alias("_depth"))
    slots = sized.groupBy("source", "_slot").agg(F.sum("size").alias("n"))
    sources = slots.groupBy("source").agg(F.sum("n").alias("source_size"), F.map_from_entries(F.collect_list(F.struct("_slot", "n"))).alias("n"))
    each = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0)))
    phases = F.array(*[F.array(*map(F.lit, s)) for s in SCHEDULES])
    plan = (
        targets(sources.select("source", "source_size"))
        .withColumnRenamed("source", "_source")
        .join(sources.select("source", each.alias("_words")), F.col("_source").eqNullSafe(F.col("source")))
        .drop("source")
        .withColumn("_schedule", F.element_at(phases, F.col("_class") + 1))
        # Words before each slot: the running sum, from an empty start.
        .withColumn("_before", F.aggregate("_words", F.array(F.lit(0).cast("long")), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))))
    )
    out = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    offset = F.get("_before", F.col("_slot")) + F.col("_depth") * F.get("_words", F.col("_slot"))
    out = out.withColumn("_offset", offset)
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST - 1)), lambda k: F.col("_offset") + k * F.col("source_size")), lambda o: o < F.col("target"))
    out = out.withColumn("positions", F.transform(starts, lambda o: position(o / F.col("target"), F.col("_schedule"))))
    return out.withColumn("taken", F.col("size") * F.size("positions")).select("_row.*", "size", "source_size", "target", "taken", "positions")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, range-sorted by `position`."""
    copies = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return copies.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
