"""Durable intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meridian.session import checkpoint_root


def shared_folder(spark, name: str) -> str:
    """A new folder of this run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet and return the stored rows.

    Later steps start from these files, so a lost executor never sends them
    back to the source, and several readers don't compute the rows again.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
