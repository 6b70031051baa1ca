"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node``, ``root`` (its smallest node).

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any
    direction; nulls and self links are ignored. Each round hangs the larger
    neighbours of a node, then the smaller ones, below the smallest of them
    (the alternating star method), which needs a number of rounds that grows
    with the logarithm of the longest chain. Every round is stored, and no
    node gathers its neighbours in one place.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that both sides of the join are plain shuffles and the rows
        # of a node with very many neighbours can be split over tasks.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = (both.where("b > a").join(least, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        edges = stored(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(joined.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
