"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent by then, divided by the
source's target; serving documents in the order of these times keeps all
sources in step with their targets. The mix is the part of that global order
that fits the total number of words. In it each source has a prefix of its own
queue, so one cut point per source says which documents are taken, and the
texts are never moved. A source that gets more words than it has starts its
queue again. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 50_000
LONG_SHARE = 0.002        # a document above this share of its source's target is long


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _place(key: Column, size: Column) -> Column:
    """Long documents stand first or last, as often as their source repeats, so that a cut falls on short ones."""
    part = F.col("target") / F.col("source_size")
    chance = F.pmod(key, F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (F.when(size <= F.col("target") * LONG_SHARE, 1)
            .when(chance < part - F.floor(part), 0).otherwise(2))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_copies: int) -> DataFrame:
    """Words that each source shall give: ``share`` of all words, split by weight.

    ``sizes`` has ``source`` and ``source_size``; ``weights`` has ``source``
    and ``weight``. No target exceeds ``most_copies`` times the source's size;
    what is cut off goes to the other sources by weight. There is one row per
    source, and only these rows are put in one order.
    """
    rows = (sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"])
            .withColumn("most", F.col("source_size") * most_copies))
    rows = rows.withColumn("wait", F.col("most") / F.col("weight"))
    order = Window.orderBy("wait", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # Sources fill up in the order of ``wait``; the first that doesn't sets the level for the rest.
    level = (F.sum("source_size").over(everything) * share - before) / after
    rows = rows.withColumn("level", level)
    common = F.min(F.when(F.col("wait") > F.col("level"), F.struct("wait", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.when(
        F.col("wait") <= F.coalesce(common, F.lit(float("inf"))), F.col("most").cast("double"))
        .otherwise(F.col("weight") * common).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_copies: int = 2,
                seed: int = 0) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (null is a source of its
    own); ``weights`` gives each source a positive ``weight``. Adds ``size``
    (words; 0 for null and empty texts), ``source_size``, ``target`` and
    ``copies`` (0 to ``most_copies``), replacing columns of these names.
    Repeated rows are taken together. Reruns give the same mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sized = stored(docs.select("source", _words().alias("size"), _key(seed).alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(sources.drop("n"), weights, share, most_copies), "targets")
    rows = sized.count()
    slices = rows // ROWS_PER_SLICE + 1
    total = targets.agg(F.sum("target")).first()[0] or 0.0

    same = sized["source"].eqNullSafe(targets["source"])
    queue = (sized.where("size > 0").join(targets, same).drop(targets["source"])
             .withColumn("place", _place(F.col("key"), F.col("size")))
             .withColumn("slice", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * slices).cast("int")))
    # Words sent before each slice of a queue, then within the slice.
    in_source = Window.partitionBy("source").orderBy("place", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (queue.groupBy("source", "place", "slice").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(in_source), F.lit(0)))
               .select(F.col("source").alias("s"), F.col("place").alias("p"), F.col("slice").alias("i"), "before"))
    in_slice = (Window.partitionBy("source", "place", "slice").orderBy("key", "size")
                .rowsBetween(Window.unboundedPreceding, 0))
    sent = (queue.withColumn("within", F.sum("size").over(in_slice))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p"))
                  & (F.col("slice") == F.col("i"))))
    times = stored(
        sent.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
        .withColumn("finish", (F.col("before") + F.col("within") + F.col("round") * F.col("source_size"))
                    / F.col("target"))
        .where("finish <= 2").select("source", "round", "place", "key", "size", "finish",
                                     F.floor(F.col("finish") * slices * 8).alias("range")), "times")
    # The global order: ranges of finish times, then the order within a range.
    ranges = times.groupBy("range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("earlier", F.coalesce(F.sum("words").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("words")
    in_range = (Window.partitionBy("range").orderBy("finish", "source", "round", "key")
                .rowsBetween(Window.unboundedPreceding, 0))
    cuts = (times.withColumn("served", F.sum("size").over(in_range)).join(ranges, "range")
            .where(F.col("earlier") + F.col("served") <= F.lit(total))
            .groupBy("source").agg(F.max(F.struct("round", "place", "key", "size")).alias("cut")))
    cuts = stored(targets.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "cut"), "cuts")

    result = (docs.withColumn("size", _words()).withColumn("_key", _key(seed))
              .join(cuts, F.col("source").eqNullSafe(F.col("_source"))))
    place = _place(F.col("_key"), F.col("size"))
    copies = sum((F.when(F.struct(F.lit(r).alias("round"), place.alias("place"), F.col("_key").alias("key"),
                                  F.col("size").alias("size")) <= F.col("cut"), 1).otherwise(0)
                  for r in range(most_copies)), F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(F.lit(0))
    return result.withColumn("copies", copies).drop("_key", "_source", "cut")
