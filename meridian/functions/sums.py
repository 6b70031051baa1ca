"""Sums of non-negative doubles that are exact for every range and order of values.

A double is a whole number times a power of two. Values are grouped by ranges
of 32 powers; within a range they are whole multiples of one unit and are added
as decimals without loss. Only the sums of the few ranges of a group are put
together in the end, as whole numbers, and rounded once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_POWERS = 32
UNIT_POWER = 54           # below the start of a range: finer than the last bit of any value in it
LOW_PART = float(1 << 44)


def _rounded(parts: pd.Series) -> pd.Series:
    def total(ranges) -> float:
        least = min(r["range"] for r in ranges)
        units = sum((int(r["high"]) * int(LOW_PART) + int(r["low"])) << RANGE_POWERS * (r["range"] - least) for r in ranges)
        power = RANGE_POWERS * least - UNIT_POWER
        try:
            return units / (1 << -power) if power < 0 else float(units << power)
        except OverflowError:
            return float("inf")
    return pd.Series([total(r) for r in parts], dtype=float)


def exact_sums(rows: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """The correctly rounded sum of ``value`` for each combination of ``keys``, as column ``name``.

    ``value`` must be finite and not negative; nulls count as 0. A sum beyond
    the range of doubles is infinite.
    """
    x = F.coalesce(value.cast("double"), F.lit(0.0))
    power = F.when(x > 0, F.floor(F.log2(x) / RANGE_POWERS)).otherwise(0).cast("int")
    # In two steps, as the whole factor may exceed the range of doubles.
    up = UNIT_POWER - F.col("_range") * RANGE_POWERS
    first = F.floor(up / 2)
    units = F.col("_x") * F.pow(F.lit(2.0), first) * F.pow(F.lit(2.0), up - first)
    high = F.floor(units / LOW_PART)
    exact = lambda c: F.sum(c.cast("decimal(20,0)"))
    return (rows.select(*keys, x.alias("_x"), power.alias("_range")).withColumn("_units", units)
            .groupBy(*keys, "_range").agg(exact(high).alias("high"),
                                          exact(F.col("_units") - high * LOW_PART).alias("low"))
            .groupBy(*keys).agg(F.collect_list(F.struct(F.col("_range").alias("range"), "high", "low")).alias("_parts"))
            .select(*keys, F.pandas_udf(_rounded, "double")("_parts").alias(name)))
