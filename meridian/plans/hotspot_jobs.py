"""Hot spots over time, from several starts, and against the best possible solution."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.time import utc_date
from meridian.operators import clustering as C
from meridian.operators import distance as D
from meridian.operators.farthest import POOL_ROWS, far_picks
from meridian.plans.output import write_table
from meridian.sources.points import pickup_points
from meridian.sources.tables import read_pickups


def daily_coresets(points: DataFrame, k: int, z: int) -> DataFrame:
    """For every ``day``, k+z+1 farthest-first picks of its points, weighted by the points nearest to each."""
    days = points.where("day is not null").select(
        F.lit("").alias("_grp"), F.unix_date("day").alias("part"), "point_id", "vec", F.lit(1.0).alias("weight"))
    picks = C.traverse(days, k + z + 1, dim=2)
    return picks.select(F.date_from_unix_date("part").alias("day"), "rank", "point_id", "vec", "weight")


def window_hotspots(coresets: DataFrame, k: int, z: int, alpha: float, days: int) -> DataFrame:
    """Hot spots of the ``days`` dates ending with each day, from the coresets of these days alone."""
    present = coresets.select("day").distinct()
    held = coresets.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    windows = held.join(present.select(F.col("day").alias("end")), "end").select(
        F.col("end").cast("string").alias("_grp"), F.unix_date("day").alias("part"), "rank", "point_id", "vec", "weight")
    solved = C.solve_coresets(windows, k, z, alpha, 2, days * (k + z + 1))
    return solved.select(F.col("_grp").cast("date").alias("day"), "rank", "point_id", F.col("vec")[0].alias("lat"),
                         F.col("vec")[1].alias("lon"), "r_final")


def rolling_hotspots_job(spark: SparkSession, base: str, k: int = 5, z: int = 20, alpha: float = 2.0, days: int = 7,
                         coreset_table: str = "daily_coresets", table: str = "rolling_hotspots") -> DataFrame:
    """Hot spots of the week ending with each day.

    Every day's pickups are read once, for a small coreset that is kept as a
    table; all windows are combined from these rows.
    """
    C._check(k=k, z=z, alpha=alpha)
    if days < 1:
        raise ValueError("days must be >= 1")
    points = pickup_points(read_pickups(spark, base), extra={"day": utc_date(F.first("pickup_ts"))})
    coresets = write_table(daily_coresets(points, k, z), coreset_table)
    return write_table(window_hotspots(coresets, k, z, alpha, days), table)


def farthest_picks(points: DataFrame, size: int, dim: int, pool_rows: int = POOL_ROWS) -> list[tuple[int, list, float | None]]:
    """The farthest-first picks of ``clustering.farthest_first``: id, vector, distance when picked."""
    C._check(size=size)
    first = points.agg(F.min(F.struct("point_id", "vec")).alias("p")).first()["p"]
    if first is None:
        return []
    one = points.select(F.lit(0).alias("part"), "point_id", "vec")
    picks = far_picks(one, {0: (first["point_id"], list(first["vec"]), None)}, size, dim, pool_rows)[0]
    return [(i, v, None if d2 is None else math.sqrt(d2)) for i, v, d2 in picks]


def kcenter_optimality_gap_job(spark: SparkSession, base: str, k: int = 14, z: int = 100, parts: int = 8,
                               alpha: float = 2.0) -> DataFrame:
    """How many times worse than the best solution the pickup hot spots can be.

    Of k+z+1 points that lie far apart, two that aren't ignored share a center,
    so half their least distance bounds every solution from below.
    """
    points = pickup_points(read_pickups(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = C.kcenter_outliers(points, k, z, parts, alpha, dim=2).center_vecs
        objective = D.kcenter_objective(points, centers, z).first()[0] if centers else 0.0
        picks = farthest_picks(points, k + z + 1, 2)
    finally:
        points.unpersist()
    bound = picks[-1][2] / 2 if len(picks) == k + z + 1 else 0.0
    return spark.createDataFrame([(objective, bound, objective / bound if bound else None)],
                                 "objective double, lower_bound double, ratio double")


def kcenter_restarts_job(spark: SparkSession, base: str, k: int = 14, z: int = 100, parts: int = 8,
                         alpha: float = 2.0, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Two-round k-center from several random starts; the best has the least objective."""
    if len(set(seeds)) < len(seeds) or not seeds:
        raise ValueError("seeds must be distinct, and at least one")
    points = pickup_points(read_pickups(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        firsts = C.prepare(points, parts).groupBy("part").agg(*[
            F.min(F.struct(C._start_key(s).alias("key"), "point_id"))["point_id"].alias(str(s)) for s in seeds]).orderBy("part").collect()
        runs = {s: C.kcenter_outliers(points, k, z, parts, alpha, seed=s, dim=2) for s in seeds}
        solved = {s: r.center_vecs for s, r in runs.items() if r.center_vecs}
        objectives = D.kcenter_objectives(points, solved, dict.fromkeys(solved, z)) if solved else {}
    finally:
        points.unpersist()
    best = min(seeds, key=lambda s: (objectives.get(s, 0.0), s))
    return spark.createDataFrame(
        [(s, [r[str(s)] for r in firsts], runs[s].center_ids, runs[s].r_final, runs[s].n_guesses, objectives.get(s, 0.0), s == best)
         for s in seeds],
        "seed int, start_ids array<bigint>, center_ids array<bigint>, r_final double, n_guesses int, objective double, is_best boolean")
