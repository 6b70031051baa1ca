"""Popularity kept up to date from the sales log read as a stream.

Distinct buyers need exact deduplication, so each job deduplicates its key
(country or day, product, customer) in streaming state and counts the new
distinct keys per product. State and progress live in the checkpoint, so a
stopped job resumes where it left off; results go to tables whose writes
are idempotent per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.time import utc_date
from meridian.session import checkpoint_root
from meridian.sources.tables import PURCHASES_SCHEMA, table_path
from meridian.streaming.common import locations, read_stream, upsert_partitions

BUCKETS = 16


def _kept(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("quantity") > 0)
            .withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(""))))


def streaming_popularity(spark: SparkSession, source: str, checkpoint: str, table: str,
                         max_files: int | None = None) -> DataFrame:
    """Distinct buyers per (country, product), upserted into ``table`` in place.

    Runs until the source has no new files (available-now trigger), and can
    be run again later to take in new files.
    """
    checkpoint_root(spark)
    s = read_stream(spark, source, PURCHASES_SCHEMA, max_files)
    pops = (_kept(s).select("country", "product_id", "customer_id")
            .dropDuplicates(["country", "product_id", "customer_id"])
            .groupBy("country", "product_id").agg(F.count(F.lit(1)).alias("popularity")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("country", "product_id"), F.lit(BUCKETS)))
        upsert_partitions(rows, table, ["country", "product_id"], "bucket")

    q = (pops.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table).select("country", "product_id", "popularity")


def streaming_popularity_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "purchases")
    ckpt, table = locations(spark, "streaming_popularity", source)
    return streaming_popularity(spark, source, ckpt, table)


def streaming_distinct_purchases(spark: SparkSession, source: str, checkpoint: str, table: str,
                                 max_files: int | None = None) -> DataFrame:
    """Running rows, kept rows and distinct (product, customer) pairs.

    Two streams over the same source: global counts, and the count of the
    distinct pairs kept in deduplication state. Each rewrites a one-row
    table per micro-batch.
    """
    checkpoint_root(spark)
    s = read_stream(spark, source, PURCHASES_SCHEMA, max_files)
    counts = s.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.coalesce(F.sum(F.when(F.col("quantity") > 0, 1).otherwise(0)), F.lit(0))
                   .cast("long").alias("n_kept"))
    pairs = (_kept(s).select("product_id", "customer_id").dropDuplicates(["product_id", "customer_id"])
             .agg(F.count(F.lit(1)).alias("n_pairs")))
    for name, df in (("counts", counts), ("pairs", pairs)):
        path = f"{table}/{name}"
        q = (df.writeStream.outputMode("complete")
             .foreachBatch(lambda b, _i, p=path: b.write.mode("overwrite").parquet(p))
             .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
        q.awaitTermination()
    c = spark.read.parquet(f"{table}/counts")
    p = spark.read.parquet(f"{table}/pairs")
    return c.select("n_rows", "n_kept", p.select("n_pairs").scalar().alias("n_pairs"))


def streaming_distinct_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "purchases")
    ckpt, table = locations(spark, "streaming_distinct_purchases", source)
    return streaming_distinct_purchases(spark, source, ckpt, table)


def streaming_windowed_popularity(spark: SparkSession, source: str, checkpoint: str, table: str,
                                  max_files: int | None = None) -> DataFrame:
    """Distinct buyers per (invoice day, product) over rows at most a day late.

    A row is on time when received_ts <= invoice_ts + 24 hours; other rows
    are dropped by that rule, not by batching. There is no watermark: one
    invoice dated far ahead would carry it past rows that are on time. The
    state therefore keeps every day's distinct buyers, so use a state store on
    disk for a long-lived stream. Each batch upserts its days into ``table``,
    partitioned by day.
    """
    checkpoint_root(spark)
    s = read_stream(spark, source, PURCHASES_SCHEMA, max_files)
    on_time = _kept(s).where(F.col("received_ts") <= F.col("invoice_ts") + F.expr("INTERVAL 24 HOURS"))
    daily = (on_time.select(utc_date("invoice_ts").alias("day"), "product_id", "customer_id")
             .dropDuplicates(["day", "product_id", "customer_id"])
             .groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("popularity")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(batch, table, ["day", "product_id"], "day")

    q = (daily.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table).select("day", "product_id", "popularity")


def streaming_windowed_popularity_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "purchases")
    ckpt, table = locations(spark, "streaming_windowed_popularity", source)
    return streaming_windowed_popularity(spark, source, ckpt, table)
