"""Shared pieces of the streaming jobs: sources, checkpoints, upserts."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.session import stream_checkpoint, warehouse_path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream with a declared schema.

    A table stored as one file is watched through its folder, restricted to
    that file name; a table stored as a folder is watched whole.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_name(query: str, source: str) -> str:
    """A stream's name tied to its source, so two sources never share state."""
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    return f"{query}_{digest}"


def locations(spark: SparkSession, query: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, result table folder) of one streaming job."""
    name = run_name(query, source)
    return stream_checkpoint(spark, name), warehouse_path(spark, "streams", name)


def upsert_partitions(batch: DataFrame, table: str, keys: list[str], bucket_col: str) -> None:
    """Replace the rows of ``keys`` present in ``batch`` in a table partitioned
    by ``bucket_col``; only the partitions the batch touches are rewritten.

    The merged rows are checkpointed first, so the write never reads the
    files it replaces. Replaying a batch writes the same rows again.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(bucket_col).distinct().collect()]
    if not touched:
        return
    merged = batch
    existing = read_if_exists(spark, table)
    if existing is not None:
        current = existing.where(F.col(bucket_col).isin(touched))
        kept = current.join(batch.select(*keys), keys, "left_anti")
        merged = kept.unionByName(batch.select(*current.columns))
    merged = merged.repartitionByRange(bucket_col, *keys).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(bucket_col).parquet(table))
