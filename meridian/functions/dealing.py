"""Rows dealt to as many tasks as their number asks for, before they are grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one task; as many distinct sales rows take about 200 MB there.
TASK_ROWS = 500_000


def deal(df: DataFrame, n_rows: int, *keys: Column) -> DataFrame:
    """Rows with equal ``keys`` in one task, about ``TASK_ROWS`` of the ``n_rows`` in each."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-n_rows // TASK_ROWS)), *keys)


def distinct_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """One row per distinct row of the about ``n_rows`` rows, nulls equal to nulls."""
    hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    return deal(hashed, n_rows, F.col("_row_hash")).distinct().select(df.columns)
