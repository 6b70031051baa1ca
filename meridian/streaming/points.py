"""Pickup points read as a stream: nearest-center labels and a live coreset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.vectors import DEFAULT_CENTERS, is_finite
from meridian.operators import clustering as C
from meridian.operators.distance import assign_nearest, center_list
from meridian.session import checkpoint_root
from meridian.sources.tables import PICKUPS_SCHEMA, table_path
from meridian.streaming.common import locations, read_if_exists, read_stream


def _points(stream: DataFrame) -> DataFrame:
    ok = stream.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    return (ok.dropDuplicates(["point_id"])
            .select("point_id", "pickup_ts", F.array("lat", "lon").alias("vec")))


def streaming_label_points(spark: SparkSession, source: str, checkpoint: str, table: str,
                           centers=DEFAULT_CENTERS, max_files: int | None = None) -> DataFrame:
    """Nearest center and distance of every pickup, appended to ``table``.

    Re-sent rows are dropped by point_id in streaming state. The file sink
    commits each micro-batch once, so a restart neither loses nor repeats
    a point.
    """
    checkpoint_root(spark)
    cs = center_list(centers)
    labels = assign_nearest(_points(read_stream(spark, source, PICKUPS_SCHEMA, max_files)), cs)
    q = (labels.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table).select("point_id", "center_rank", "dist")


def streaming_label_points_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "pickups")
    ckpt, table = locations(spark, "streaming_label_points", source)
    return streaming_label_points(spark, source, ckpt, table)


def streaming_coreset(spark: SparkSession, source: str, checkpoint: str, table: str, k: int = 14,
                      z: int = 100, parts: int = 8, alpha: float = 2.0,
                      max_files: int | None = None) -> DataFrame:
    """A weighted coreset of all pickups so far, and k-center with outliers on it.

    Merge and reduce: each micro-batch's new points (weight 1) are joined
    with the previous coreset rows (with their weights), and every part is
    reduced again to k+z+1 farthest-first picks weighted by what they stand
    for; round two is then solved on the new coreset. Coreset and centers
    are written under the batch id, so a replayed batch rewrites the same
    rows, and readers take the latest batch.
    """
    checkpoint_root(spark)
    size = k + z + 1
    cs_path, centers_path = f"{table}/coreset", f"{table}/centers"

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("point_id", "vec", F.lit(1.0).alias("weight"))
        previous = read_if_exists(spark, cs_path)
        if previous is not None:
            last = previous.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if last is not None:
                new = new.unionByName(previous.where(F.col("batch") == last)
                                      .select("point_id", "vec", "weight"))
        tr = C.traverse(C.prepare(new, parts), size, [size], 2).checkpoint(eager=True)
        (tr.select("part", "rank", "point_id", "vec", "weight", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(cs_path))
        solved = C.solve_coresets(tr, k, z, alpha, 2, parts * size)
        (solved.select("rank", "point_id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"),
                       "r_final", "uncovered_weight", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(centers_path))

    q = (_points(read_stream(spark, source, PICKUPS_SCHEMA, max_files)).writeStream
         .foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    centers = spark.read.parquet(centers_path)
    latest = centers.agg(F.max("batch")).scalar()
    return centers.where(F.col("batch") == latest).select("batch", "rank", "point_id", "lat", "lon",
                                                          "r_final", "uncovered_weight")


def streaming_coreset_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "pickups")
    ckpt, table = locations(spark, "streaming_coreset", source)
    return streaming_coreset(spark, source, ckpt, table)
