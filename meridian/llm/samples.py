"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows at the most, for each value of ``by`` if given.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones; a
    table, or a value of ``by``, with fewer rows is taken whole. ``by`` must
    be a label with few distinct values, whose counts are broadcast.
    """
    counts = rows.groupBy(*([by] if by else [])).agg(F.count("*").alias("_n"))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    chosen = place * F.col("_n") < F.lit(most * 1_000_000)
    joined = rows.join(F.broadcast(counts), by) if by else rows.crossJoin(F.broadcast(counts))
    return joined.where(chosen).drop("_n")
