"""Point jobs: pickups, weighted point sets and raw point files.

Each job takes ``(spark, base)``, the folder holding the tables, plus its
parameters with everyday defaults. Pickups become points ``[lat, lon]`` of
weight 1, one per point_id; weighted sets keep their valid rows only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.time import utc_hour
from meridian.functions.sums import exact_sums
from meridian.functions.vectors import DEFAULT_CENTERS, SET_DIMENSIONS, nearest_center, valid_weighted_point
from meridian.operators import clustering as C
from meridian.operators import distance as D
from meridian.plans.output import write_table
from meridian.sources.points import (assign_parts, number_points, parse_point_lines, pickup_points,
                                     scan_points, scan_points_with_rejects, weighted_set)
from meridian.sources.tables import read_lines, read_pickups, read_weighted_points

HOTSPOT_K, HOTSPOT_Z, HOTSPOT_L, HOTSPOT_ALPHA = 14, 100, 8, 2.0


def _pickups(spark: SparkSession, base: str) -> DataFrame:
    return pickup_points(read_pickups(spark, base))


def _set(spark: SparkSession, base: str, set_name: str) -> DataFrame:
    return weighted_set(read_weighted_points(spark, base), set_name)


# ---------------------------------------------------------------- given centers


def distance_to_job(spark: SparkSession, base: str, anchor=(44.55, 11.42)) -> DataFrame:
    return D.distance_to(_pickups(spark, base), anchor)


def assign_nearest_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS) -> DataFrame:
    return D.assign_nearest(_pickups(spark, base), centers)


def center_weights_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS) -> DataFrame:
    return D.center_weights(_pickups(spark, base), centers)


def uncovered_points_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS,
                         radius: float = 0.02) -> DataFrame:
    return D.uncovered_points(_pickups(spark, base), centers, radius)


def farthest_points_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS, n: int = 100) -> DataFrame:
    return D.farthest_points(_pickups(spark, base), centers, n)


def kcenter_objective_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS, z: int = 100) -> DataFrame:
    return D.kcenter_objective(_pickups(spark, base), centers, z)


def assign_parts_job(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    return assign_parts(_pickups(spark, base), parts).select("point_id", "part")


# ---------------------------------------------------------------- pickups clustering


def farthest_first_job(spark: SparkSession, base: str, k: int = 14) -> DataFrame:
    return C.farthest_first(_pickups(spark, base), k, dim=2).select("rank", "point_id", "pick_dist")


def plain_kcenter_job(spark: SparkSession, base: str, k: int = 14) -> DataFrame:
    """k-center without outliers: farthest-first picks and the covering radius."""
    picks = C.farthest_first(_pickups(spark, base), k, dim=2).persist()
    radius = picks.agg(F.max("radius")).scalar()
    return picks.select("rank", "point_id", radius.alias("radius"))


def weighted_coreset_job(spark: SparkSession, base: str, size: int = 111, parts: int = 8) -> DataFrame:
    return C.weighted_coreset(_pickups(spark, base), size, parts, dim=2).select("part", "rank", "point_id", "weight")


def weighted_coreset_seeded_job(spark: SparkSession, base: str, size: int = 111, parts: int = 8,
                                seed: int = 1) -> DataFrame:
    """The coreset from a seeded first pick in each part, to see how much a solution depends on the start."""
    return C.weighted_coreset(_pickups(spark, base), size, parts, seed, dim=2).select(
        "part", "rank", "point_id", "weight")


def kcenter_outliers_job(spark: SparkSession, base: str, k: int = 10, z: int = 100, parts: int = 8,
                         alpha: float = 2.0) -> DataFrame:
    C._check(k=k, z=z, parts=parts, alpha=alpha)
    res = C.kcenter_outliers(_pickups(spark, base), k, z, parts, alpha, dim=2)
    return res.summary_frame(spark)


def hotspots(spark: SparkSession, base: str):
    """Pickup points (persisted) and the hot spot centers of two-round k-center."""
    pts = _pickups(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    res = C.kcenter_outliers(pts, HOTSPOT_K, HOTSPOT_Z, HOTSPOT_L, HOTSPOT_ALPHA, dim=2)
    return pts, res


def labelled_points(pts: DataFrame, centers, z: int) -> DataFrame:
    """Nearest center, distance and an outlier flag on the z farthest points."""
    assigned = D.assign_nearest(pts, centers)
    far = (assigned.orderBy(F.col("dist").desc(), F.col("point_id").asc()).limit(z)
           .select("point_id", F.lit(True).alias("is_outlier")))
    return (assigned.join(F.broadcast(far), "point_id", "left")
            .select("point_id", "center_rank", "dist", F.coalesce("is_outlier", F.lit(False)).alias("is_outlier")))


def pickup_hotspots_job(spark: SparkSession, base: str, table: str = "pickup_hotspots") -> DataFrame:
    pts, res = hotspots(spark, base)
    weights = D.center_weights(pts, res.center_vecs)
    centers = spark.createDataFrame(
        [(i + 1, cid, v[0], v[1]) for i, (cid, v) in enumerate(zip(res.center_ids, res.center_vecs))],
        "rank int, point_id bigint, lat double, lon double")
    out = centers.join(weights.withColumnRenamed("center_rank", "rank"), "rank") \
        .select("rank", "point_id", "lat", "lon", F.col("n_points").alias("n_pickups"))
    stored = write_table(out, table)
    pts.unpersist()
    return stored


def pickup_outliers_job(spark: SparkSession, base: str, table: str = "pickup_outliers") -> DataFrame:
    pts, res = hotspots(spark, base)
    # At most z rows, so the list is broadcast to the points, not the reverse.
    far = F.broadcast(D.farthest_points(pts, res.center_vecs, HOTSPOT_Z))
    out = far.join(pts.select("point_id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon")), "point_id") \
        .select("rank", "point_id", "lat", "lon", "dist")
    stored = write_table(out, table)
    pts.unpersist()
    return stored


def label_points_job(spark: SparkSession, base: str, table: str = "labelled_pickups") -> DataFrame:
    pts, res = hotspots(spark, base)
    stored = write_table(labelled_points(pts, res.center_vecs, HOTSPOT_Z), table)
    pts.unpersist()
    return stored


def cluster_radii_job(spark: SparkSession, base: str) -> DataFrame:
    pts, res = hotspots(spark, base)
    lab = labelled_points(pts, res.center_vecs, HOTSPOT_Z).where(~F.col("is_outlier"))
    stats = lab.groupBy(F.col("center_rank").alias("rank")).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"),
        (D.exact_sum(F.col("dist")) / F.count(F.lit(1))).alias("mean_dist"))
    ranks = spark.range(1, len(res.center_ids) + 1).select(F.col("id").cast("int").alias("rank"))
    out = ranks.join(F.broadcast(stats), "rank", "left").select(
        "rank", F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points"), "max_dist", "mean_dist")
    out = out.persist()
    out.count()
    pts.unpersist()
    return out


def _objectives(pts: DataFrame, solved_rows: list, key: str, z_of) -> dict:
    """Objective of every setting's centers over all points, in one scan."""
    sets = {}
    for kv in sorted({r[key] for r in solved_rows}):
        rows = sorted([r for r in solved_rows if r[key] == kv], key=lambda r: r["rank"])
        sets[kv] = [list(r["vec"]) for r in rows]
    return D.kcenter_objectives(pts, sets, {kv: z_of(kv) for kv in sets})


def kcenter_k_sweep_job(spark: SparkSession, base: str, max_k: int = 16, z: int = 100, parts: int = 8,
                        alpha: float = 2.0) -> DataFrame:
    """Objective for every k = 1..K; all k share one traversal of size K+z+1."""
    pts = _pickups(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    solved = C.grouped_kcenter_outliers(pts, max_k, z, parts, alpha, dim=2, ks=list(range(1, max_k + 1)))
    rows = solved.collect()
    solved.unpersist()
    objs = _objectives(pts, rows, "k", lambda _: z)
    out = []
    for kk in range(1, max_k + 1):
        mine = [r for r in rows if r["k"] == kk]
        out.append((kk, len(mine), mine[0]["r_final"], mine[0]["n_guesses"], objs[kk]))
    pts.unpersist()
    return spark.createDataFrame(out, "k int, n_centers int, r_final double, n_guesses int, objective double")


def kcenter_z_sweep_job(spark: SparkSession, base: str, k: int = 14, parts: int = 8, alpha: float = 2.0,
                        zs=(0, 10, 100, 1000)) -> DataFrame:
    """Objective for several outlier budgets; all share one traversal."""
    pts = _pickups(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    solved = C.grouped_kcenter_outliers(pts, k, max(zs), parts, alpha, dim=2, zs=list(zs))
    rows = solved.collect()
    solved.unpersist()
    objs = _objectives(pts, rows, "z", lambda zz: zz)
    out = []
    for zz in zs:
        mine = [r for r in rows if r["z"] == zz]
        out.append((zz, mine[0]["r_final"], mine[0]["n_guesses"], objs[zz]))
    pts.unpersist()
    return spark.createDataFrame(out, "z int, r_final double, n_guesses int, objective double")


def pickup_hotspots_by_hour_job(spark: SparkSession, base: str, k: int = 5, z: int = 20, parts: int = 4,
                                alpha: float = 2.0) -> DataFrame:
    """Hot spots of every hour of the day, all hours solved in the same jobs."""
    # The hour rides along the aggregation that folds re-sent copies.
    hp = pickup_points(read_pickups(spark, base), extra={"hour": utc_hour(F.first("pickup_ts"))})
    solved = C.grouped_kcenter_outliers(hp, k, z, parts, alpha, group="hour", dim=2)
    out = solved.select(F.col("_grp").cast("int").alias("hour"), "rank", "point_id",
                        F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"))
    return out


def coreset_objective_estimate_job(spark: SparkSession, base: str, centers=DEFAULT_CENTERS, z: int = 100,
                                   size: int = 111, parts: int = 8) -> DataFrame:
    """Objective of given centers estimated from the coreset alone.

    Each coreset row stands for ``weight`` points; the estimate drops the z
    largest of those weighted distances. Every point lies within ``bound``
    of the pick it counts toward, so by the triangle inequality the exact
    objective is within estimate +- bound.
    """
    cs = C.weighted_coreset(_pickups(spark, base), size, parts, dim=2).persist()
    near = D.assign_nearest(cs, centers, keep=["weight", "radius"])
    from pyspark.sql import Window
    # The coreset has at most L * size rows, so one ordered window is bounded.
    w = Window.orderBy(F.col("dist").desc(), F.col("point_id").asc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = near.withColumn("_cum", F.sum("weight").over(w))
    est = cum.where(F.col("_cum") > F.lit(float(z))).agg(F.max("dist").alias("estimate"))
    bound = cs.agg(F.max("radius").alias("bound"))
    out = est.join(bound, how="inner").select(F.coalesce("estimate", F.lit(0.0)).alias("estimate"), "bound")
    out = out.persist()
    out.count()
    cs.unpersist()
    return out


def duplicate_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Locations held by two or more distinct pickups; -0.0 counts as 0.0."""
    pk = read_pickups(spark, base).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())

    def norm(c):
        return F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)).alias(c)

    locs = pk.select("point_id", norm("lat"), norm("lon"))
    return (locs.groupBy("lat", "lon")
            .agg(F.count_distinct("point_id").alias("n_points"), F.min("point_id").alias("first_id"))
            .where(F.col("n_points") >= 2))


def kmeans_baseline_job(spark: SparkSession, base: str, k: int = 14, seed: int = 1) -> DataFrame:
    """k-means (Spark ML, k-means||) on pickup coordinates, as a baseline.

    One row per cluster: its center, the pickups assigned to it and the
    largest and mean distance to the center; compare with the k-center hot
    spots, which bound the largest distance rather than the squared sum.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = _pickups(spark, base).withColumn("features", array_to_vector("vec")).persist()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(pts)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = D.assign_nearest(pts, centers)
    stats = assigned.groupBy(F.col("center_rank").alias("rank")).agg(
        F.count(F.lit(1)).alias("n_pickups"), F.max("dist").alias("max_dist"), F.avg("dist").alias("mean_dist"))
    rows = spark.createDataFrame([(i + 1, c[0], c[1]) for i, c in enumerate(centers)],
                                 "rank int, lat double, lon double")
    out = rows.join(stats, "rank", "left").select(
        "rank", "lat", "lon", F.coalesce("n_pickups", F.lit(0).cast("long")).alias("n_pickups"),
        "max_dist", "mean_dist").persist()
    out.count()
    pts.unpersist()
    return out


# ---------------------------------------------------------------- weighted sets


def pairwise_distances_job(spark: SparkSession, base: str, set_name: str = "s64") -> DataFrame:
    return D.pairwise_distances(_set(spark, base, set_name), SET_DIMENSIONS[set_name])


def radius_join_job(spark: SparkSession, base: str, set_name: str = "s2", radius: float = 0.05,
                    include_self: bool = False) -> DataFrame:
    pts = _set(spark, base, set_name)
    return D.radius_join(pts, pts, radius, SET_DIMENSIONS[set_name], include_self).select("a_id", "b_id", "dist")


def ball_weights_job(spark: SparkSession, base: str, set_name: str = "s2", radius: float = 0.05) -> DataFrame:
    return D.ball_weights(_set(spark, base, set_name), radius, SET_DIMENSIONS[set_name])


def densest_ball_job(spark: SparkSession, base: str, set_name: str = "s2", radius: float = 0.05) -> DataFrame:
    return D.densest_ball(_set(spark, base, set_name), radius, SET_DIMENSIONS[set_name])


def initial_radius_job(spark: SparkSession, base: str, set_name: str = "s3", k: int = 5, z: int = 6) -> DataFrame:
    return D.initial_radius(_set(spark, base, set_name), k, z, SET_DIMENSIONS[set_name])


def nearest_neighbor_distance_job(spark: SparkSession, base: str, set_name: str = "s8") -> DataFrame:
    return D.nearest_neighbor_distance(_set(spark, base, set_name), SET_DIMENSIONS[set_name])


def greedy_cover_job(spark: SparkSession, base: str, set_name: str = "s3", k: int = 5, radius: float = 4.0,
                     alpha: float = 0.0) -> DataFrame:
    return C.greedy_cover(_set(spark, base, set_name), k, radius, alpha, SET_DIMENSIONS[set_name])


def weighted_kcenter_outliers_job(spark: SparkSession, base: str, set_name: str = "s3", k: int = 5,
                                  z: float = 6, alpha: float = 0.0) -> DataFrame:
    res = C.weighted_kcenter_outliers(_set(spark, base, set_name), k, z, alpha, SET_DIMENSIONS[set_name])
    return res.summary_frame(spark)


def grouped_kcenter_job(spark: SparkSession, base: str, k: int = 5, z: int = 6, parts: int = 4,
                        alpha: float = 2.0) -> DataFrame:
    """Two-round k-center with outliers for every point set in one grouped run.

    Sets differ in dimension; each group of the traversal and of round two
    reads its own dimension from its vectors."""
    wp = read_weighted_points(spark, base).where(valid_weighted_point())
    one = wp.select("point_id", "vec", "weight", "set_name")
    solved = C.grouped_kcenter_outliers(one, k, z, parts, alpha, group="set_name", dim=C.PER_GROUP)
    return solved.select(F.col("_grp").alias("set_name"), "rank", "point_id", "r_final")


def _objective(pts: DataFrame, centers: list, z: int) -> float | None:
    """The k-center objective; without any center there is none."""
    return D.kcenter_objective(pts, centers, z).first()["objective"] if centers else None


def _clustering_summary(spark, pts: DataFrame, dim: int, k: int, z: int, parts):
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    n = pts.count()
    if parts is None:
        res = C.weighted_kcenter_outliers(pts, k, z, 0.0, dim)
    else:
        res = C.kcenter_outliers(pts, k, z, parts, 2.0, dim=dim)
    obj = _objective(pts, res.center_vecs, z)
    pts.unpersist()
    return n, res, obj


def clustering_report_job(spark: SparkSession, base: str, set_name: str = "s3", k: int = 5, z: int = 6,
                          parts: int | None = None) -> DataFrame:
    """One-row run summary, solved sequentially (parts None) or in two rounds."""
    C._check(k=k, z=z, parts=parts)
    n, res, obj = _clustering_summary(spark, _set(spark, base, set_name), SET_DIMENSIONS[set_name], k, z, parts)
    row = (n, k, z, parts, res.r_initial, res.r_final, res.n_guesses, res.uncovered_weight, obj)
    return spark.createDataFrame([row], "n_points bigint, k int, z int, parts int, r_initial double, "
                                        "r_final double, n_guesses int, uncovered_weight double, objective double")


def coreset_quality_job(spark: SparkSession, base: str, set_name: str = "s3", k: int = 5, z: int = 6,
                        parts: int = 4) -> DataFrame:
    """Objective of the two-round solution against the sequential one."""
    d = SET_DIMENSIONS[set_name]
    pts = _set(spark, base, set_name).persist()
    seq = C.weighted_kcenter_outliers(pts, k, z, 0.0, d)
    two = C.kcenter_outliers(pts, k, z, parts, 2.0, dim=d)
    s = _objective(pts, seq.center_vecs, z)
    t = _objective(pts, two.center_vecs, z)
    pts.unpersist()
    ratio = t / s if s else None
    return spark.createDataFrame([(s, t, ratio)], "sequential double, two_round double, ratio double")


def point_set_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows, valid points, total weight and bounding box of every set."""
    wp = read_weighted_points(spark, base)
    ok = valid_weighted_point()
    counts = wp.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_valid"))
    weights = exact_sums(wp.where(ok), ["set_name"], F.col("weight"), "total_weight")
    boxes = []
    for name, d in SET_DIMENSIONS.items():
        valid = wp.where((F.col("set_name") == name) & ok)
        boxes.append(valid.groupBy("set_name").agg(
            F.array(*[F.min(F.col("vec")[i]) for i in range(d)]).alias("box_min"),
            F.array(*[F.max(F.col("vec")[i]) for i in range(d)]).alias("box_max")))
    box = boxes[0]
    for b in boxes[1:]:
        box = box.unionByName(b)
    return counts.join(weights, "set_name", "left").join(box, "set_name", "left").select(
        "set_name", "n_rows", "n_valid", "total_weight", "box_min", "box_max")


VALIDATION_RULES = ("null_vec", "wrong_dimension", "non_finite", "bad_weight")


def validate_points(points: DataFrame) -> DataFrame:
    """Rows no clustering job may use, with the first rule each breaks."""
    from meridian.functions.vectors import all_finite, is_finite
    dims = F.create_map(*[x for n, d in SET_DIMENSIONS.items() for x in (F.lit(n), F.lit(d))])
    dim = F.element_at(dims, F.col("set_name"))
    v, w = F.col("vec"), F.col("weight")
    reason = (F.when(v.isNull(), F.lit("null_vec"))
              .when(dim.isNull() | (F.size(v) != dim), F.lit("wrong_dimension"))
              .when(~F.coalesce(all_finite(v), F.lit(False)), F.lit("non_finite"))
              .when(~is_finite(w) | (w < 0), F.lit("bad_weight")))
    return points.select("point_id", "set_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_points_job(spark: SparkSession, base: str, table: str = "point_quarantine") -> DataFrame:
    return write_table(validate_points(read_weighted_points(spark, base)), table)


# ---------------------------------------------------------------- raw point files


def scan_points_job(spark: SparkSession, base: str, set_name: str = "s3") -> DataFrame:
    return scan_points(read_lines(spark, base, "point_lines"), set_name)


def _job_summary(spark, base, set_name, dim, k, z, parts, table):
    C._check(k=k, z=z, parts=parts)
    lines = read_lines(spark, base, "point_lines")
    points, rejected = scan_points_with_rejects(lines, set_name, dim)
    write_table(rejected.select("file_name", "line_no", "line"), table + "_rejected")
    n_rejected = rejected.count()
    pts = points.persist(StorageLevel.MEMORY_AND_DISK)
    n = pts.count()
    if parts is None:
        res = C.weighted_kcenter_outliers(pts, k, z, 0.0, dim)
    else:
        res = C.kcenter_outliers(pts, k, z, parts, 2.0, dim=dim)
    obj = _objective(pts, res.center_vecs, z)
    pts.unpersist()
    return n, n_rejected, res, obj


def sequential_clustering_job(spark: SparkSession, base: str, set_name: str = "s2", dim: int = 2, k: int = 5,
                              z: int = 6, table: str = "sequential_clustering") -> DataFrame:
    """Parse one set of point files, solve sequentially (alpha 0), write the summary."""
    n, rej, res, obj = _job_summary(spark, base, set_name, dim, k, z, None, table)
    row = (n, rej, k, z, res.r_initial, res.r_final, res.n_guesses, res.uncovered_weight, obj,
           [int(c) for c in res.center_ids])
    df = spark.createDataFrame([row], "n_points bigint, n_rejected bigint, k int, z int, r_initial double, "
                                      "r_final double, n_guesses int, uncovered_weight double, objective double, "
                                      "center_ids array<bigint>")
    return write_table(df, table)


def two_round_clustering_job(spark: SparkSession, base: str, set_name: str = "s2", dim: int = 2, k: int = 5,
                             z: int = 6, parts: int = 4, table: str = "two_round_clustering") -> DataFrame:
    """Parse one set of point files, cluster in two rounds (alpha 2), write the summary."""
    n, rej, res, obj = _job_summary(spark, base, set_name, dim, k, z, parts, table)
    row = (n, rej, k, z, parts, res.coreset_rows, res.r_initial, res.r_final, res.n_guesses,
           res.uncovered_weight, obj, [int(c) for c in res.center_ids])
    df = spark.createDataFrame([row], "n_points bigint, n_rejected bigint, k int, z int, parts int, "
                                      "coreset_rows bigint, r_initial double, r_final double, n_guesses int, "
                                      "uncovered_weight double, objective double, center_ids array<bigint>")
    return write_table(df, table)


def ingest_point_files_job(spark: SparkSession, base: str, table: str = "points") -> DataFrame:
    """Typed points table partitioned by set, with stable ids; rejects aside."""
    lines = read_lines(spark, base, "point_lines")
    parsed = parse_point_lines(lines).persist()
    rejected = parsed.where(~F.col("valid")).select(
        "file_name", "line_no",
        F.when(F.col("set_name") == "", F.lit("unknown_set")).otherwise(F.lit("malformed")).alias("reason"),
        "line")
    write_table(rejected, table + "_rejected")
    numbered = number_points(parsed).select("set_name", "file_name", "line_no", "id", "vec")
    stored = write_table(numbered, table, partition_by=["set_name"])
    parsed.unpersist()
    return stored.select("set_name", "file_name", "line_no", "id", "vec")



def hotspot_drift(points: DataFrame, split, k: int = HOTSPOT_K, z: int = HOTSPOT_Z, parts: int = HOTSPOT_L,
                  alpha: float = HOTSPOT_ALPHA) -> DataFrame:
    """Hot spots before and after ``split`` (a timestamp column value) and how
    far each later hot spot lies from the nearest earlier one.

    Both periods are solved by two-round k-center with outliers in the same
    grouped run (the period is the group); the earlier centers, at most k,
    become literals of the distance expression for the later ones.
    """
    spark = points.sparkSession
    tagged = points.withColumn("period", F.when(F.col("pickup_ts") < split, F.lit("before")).otherwise(F.lit("after")))
    solved = C.grouped_kcenter_outliers(tagged, k, z, parts, alpha, group="period", dim=2)
    rows = solved.select("_grp", "rank", "point_id", "vec").collect()
    solved.unpersist()
    before = sorted([r for r in rows if r["_grp"] == "before"], key=lambda r: r["rank"])
    after = spark.createDataFrame(
        [(r["rank"], r["point_id"], list(r["vec"])) for r in rows if r["_grp"] == "after"],
        "rank int, point_id bigint, vec array<double>")
    if not before:
        return after.select("rank", "point_id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"),
                            F.lit(None).cast("int").alias("earlier_rank"), F.lit(None).cast("double").alias("drift"))
    near = nearest_center("vec", [list(r["vec"]) for r in before])
    return after.select("rank", "point_id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"),
                        near["rank"].cast("int").alias("earlier_rank"), F.sqrt(near["d2"]).alias("drift"))


def hotspot_drift_job(spark: SparkSession, base: str, split: str = "2025-07-01") -> DataFrame:
    """Hot spots of the second half of the pickups against those of the first half."""
    from meridian.functions.time import utc_timestamp
    pts = pickup_points(read_pickups(spark, base), extra={"pickup_ts": F.first("pickup_ts")})
    return hotspot_drift(pts, utc_timestamp(split))
