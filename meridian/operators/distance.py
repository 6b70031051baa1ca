"""Distance operators over point tables: assignment, scoring and distance joins.

Points are ``point_id bigint, vec array<double>`` (plus ``weight`` where it
matters). Centers are a short list of vectors, ranked 1, 2, ... in list
order; they are compiled into the expressions themselves, so assigning a
point to its nearest center is a narrow projection: the point table is
never shuffled and no join is planned.

Distance joins (all pairs, radius pairs, nearest neighbours) avoid cross
products: they are equi-joins on block or grid-cell keys followed by an
exact distance filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.ranking import small_rank
from meridian.functions.sums import exact_sums
from meridian.functions.vectors import nearest_center, sq_dist_cols, sq_dist_to
from meridian.operators.neighbours import nearest_neighbours

# Centers are compiled into expressions; past this many a plan would be unwieldy.
MAX_CENTERS = 20000


def center_list(centers) -> list[list[float]]:
    """Centers as a list of vectors, in rank order.

    Accepts a sequence of vectors or a DataFrame with ``vec`` (and ``rank``,
    which orders them). A DataFrame is collected only after its row count is
    checked against ``MAX_CENTERS``.
    """
    if isinstance(centers, DataFrame):
        n = centers.count()
        if n > MAX_CENTERS:
            raise ValueError(f"{n} centers is more than {MAX_CENTERS}")
        order = "rank" if "rank" in centers.columns else "point_id"
        rows = centers.orderBy(order).select("vec").collect()
        return [list(map(float, r["vec"])) for r in rows]
    out = [list(map(float, c)) for c in centers]
    if not out:
        raise ValueError("at least one center is required")
    if len(out) > MAX_CENTERS:
        raise ValueError(f"{len(out)} centers is more than {MAX_CENTERS}")
    return out


def distance_to(points: DataFrame, anchor: Sequence[float]) -> DataFrame:
    """Each point's squared and plain Euclidean distance to ``anchor``."""
    d2 = sq_dist_to("vec", anchor)
    return points.select("point_id", d2.alias("d2")).withColumn("dist", F.sqrt("d2"))


def assign_nearest(points: DataFrame, centers, keep: Sequence[str] = ()) -> DataFrame:
    """Nearest center (smallest rank on ties) and its distance, for each point."""
    cs = center_list(centers)
    near = nearest_center("vec", cs)
    return (points.select("point_id", *keep, near.alias("_n"))
            .select("point_id", *keep, F.col("_n.rank").cast("int").alias("center_rank"),
                    F.sqrt(F.col("_n.d2")).alias("dist")))


def center_weights(points: DataFrame, centers) -> DataFrame:
    """Number of points nearest to each center; 0 for a center nobody chose."""
    cs = center_list(centers)
    counts = assign_nearest(points, cs).groupBy("center_rank").agg(F.count(F.lit(1)).alias("n_points"))
    ranks = points.sparkSession.range(1, len(cs) + 1).select(F.col("id").cast("int").alias("center_rank"))
    return (ranks.join(F.broadcast(counts), "center_rank", "left")
            .select("center_rank", F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points")))


def uncovered_points(points: DataFrame, centers, radius: float) -> DataFrame:
    """Points farther than ``radius`` from every center, with the nearest distance."""
    return (assign_nearest(points, centers).where(F.col("dist") > F.lit(float(radius)))
            .select("point_id", "dist"))


def farthest_points(points: DataFrame, centers, n: int) -> DataFrame:
    """The n points farthest from their nearest center, ranked; ties by point_id."""
    if n < 0:
        raise ValueError("n must be >= 0")
    order = [F.col("dist").desc(), F.col("point_id").asc()]
    top = assign_nearest(points, centers).orderBy(*order).limit(n)
    return small_rank(top, order).select("rank", "point_id", "dist")


def kcenter_objective(points: DataFrame, centers, z: int) -> DataFrame:
    """Largest nearest-center distance left once the z largest are removed.

    Only the z+1 largest distances are kept (a top-k per partition, then a
    merge), so the cost is one scan whatever the table size. 0.0 when z is
    at least the number of points. Weights play no part.
    """
    if z < 0:
        raise ValueError("z must be >= 0")
    top = assign_nearest(points, centers).select("dist").orderBy(F.col("dist").desc()).limit(z + 1)
    return top.agg(F.when(F.count(F.lit(1)) == z + 1, F.min("dist")).otherwise(F.lit(0.0)).alias("objective"))


def kcenter_objectives(points: DataFrame, center_sets: dict, zs: dict) -> dict:
    """``kcenter_objective`` for several center sets in one job.

    Each set keeps its own z+1 largest distances (a top-k per partition and
    a merge); the per-set branches are unioned so they run as one job.
    """
    keys = list(center_sets)
    branches = []
    for i, key in enumerate(keys):
        near = nearest_center("vec", center_list(center_sets[key]))
        branches.append(points.select(F.lit(i).alias("s"), F.sqrt(near["d2"]).alias("dist"))
                        .orderBy(F.col("dist").desc()).limit(int(zs[key]) + 1))
    top = branches[0]
    for b in branches[1:]:
        top = top.unionByName(b)
    got = {r["s"]: r for r in top.groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.min("dist").alias("m")).collect()}
    out = {}
    for i, key in enumerate(keys):
        r = got.get(i)
        out[key] = r["m"] if r is not None and r["n"] == int(zs[key]) + 1 else 0.0
    return out


# ---------------------------------------------------------------- distance joins


def infer_dim(points: DataFrame) -> int:
    """Dimension of the vectors of a point table (one row is read)."""
    row = points.select(F.size("vec").alias("d")).first()
    if row is None:
        raise ValueError("empty point table")
    return int(row["d"])


def _dist(a: str, b: str, dim: int) -> Column:
    return F.sqrt(sq_dist_cols(a, b, dim))


def pairwise_distances(points: DataFrame, dim: int | None = None, block_rows: int = 2048) -> DataFrame:
    """Distance of every unordered pair (a_id < b_id).

    Points are hashed into B blocks of about ``block_rows`` points, and each
    block pair (i <= j) becomes one join key: a point of block i is sent to
    the keys (i, j) for j >= i on the left and (j, i) for j <= i on the
    right. Every pair meets under exactly one key, and each task compares
    two blocks, so the work spreads evenly however large the table.
    """
    d = dim or infer_dim(points)
    n = points.count()
    blocks = max(1, math.ceil(n / block_rows))
    p = points.select("point_id", "vec", F.pmod(F.xxhash64("point_id"), F.lit(blocks)).cast("int").alias("_b"))
    left = p.select(F.col("point_id").alias("a_id"), F.col("vec").alias("a_vec"), F.col("_b").alias("_i"),
                    F.explode(F.sequence(F.col("_b"), F.lit(blocks - 1))).alias("_j"))
    right = p.select(F.col("point_id").alias("b_id"), F.col("vec").alias("b_vec"), F.col("_b").alias("_j"),
                     F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"))
    joined = left.join(right, ["_i", "_j"]).where(
        (F.col("_i") != F.col("_j")) | (F.col("a_id") < F.col("b_id")))
    lo = F.least("a_id", "b_id")
    hi = F.greatest("a_id", "b_id")
    return joined.select(lo.alias("a_id"), hi.alias("b_id"), _dist("a_vec", "b_vec", d).alias("dist"))


def _grid_dims(dim: int) -> int:
    return dim if dim <= 3 else 2


def radius_join(left: DataFrame, right: DataFrame, radius: float, dim: int | None = None,
                include_self: bool = True, right_cols: Sequence[str] = (),
                cell_floor: float | None = None) -> DataFrame:
    """Ordered pairs (a_id, b_id) with distance <= radius, inclusive.

    Both sides are keyed by grid cells of side >= radius on up to three
    coordinates; the left side is sent to its 3**g neighbouring cells, the
    sides are equi-joined on the cell and the exact distance is filtered.
    This is exact in any dimension. Radius 0 joins on equal vectors. Extra
    ``right_cols`` (such as ``weight``) are carried as ``b_<name>``.
    """
    if radius < 0 or math.isnan(radius):
        raise ValueError("radius must be >= 0")
    d = dim or infer_dim(left)
    r = float(radius)
    a = left.select(F.col("point_id").alias("a_id"), F.col("vec").alias("a_vec"))
    b = right.select(F.col("point_id").alias("b_id"), F.col("vec").alias("b_vec"),
                     *[F.col(c).alias(f"b_{c}") for c in right_cols])
    if r == 0.0:
        joined = a.join(b, F.col("a_vec") == F.col("b_vec"))
    else:
        g = _grid_dims(d)
        # A cell slightly wider than the radius, so that rounding can't put a
        # pair on the bound two cells apart; widened further when coordinates are
        # so large that cell numbers would not fit a bigint.
        if cell_floor is None:
            spans = [side.select(F.max(F.greatest(*[F.abs(F.col("vec")[i]) for i in range(g)]))).first()[0]
                     for side in (left, right)]
            cell_floor = max(x or 0.0 for x in spans) / float(1 << 40)
        cell = max(r * (1 + 1e-9), cell_floor)
        offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in _offsets(g)])
        a_cells = a.withColumn("_off", F.explode(offsets)).select(
            "a_id", "a_vec", *[(F.floor(F.col("a_vec")[i] / F.lit(cell)) + F.col("_off")[i]).alias(f"_c{i}")
                               for i in range(g)])
        b_cells = b.select("*", *[F.floor(F.col("b_vec")[i] / F.lit(cell)).alias(f"_c{i}") for i in range(g)])
        joined = a_cells.join(b_cells, [f"_c{i}" for i in range(g)])
    dist = _dist("a_vec", "b_vec", d)
    out = joined.select("a_id", "b_id", "b_vec", *[f"b_{c}" for c in right_cols], dist.alias("dist")) \
        .where(F.col("dist") <= F.lit(r))
    if not include_self:
        out = out.where(F.col("a_id") != F.col("b_id"))
    return out


def _offsets(g: int) -> list[tuple[int, ...]]:
    combos = [()]
    for _ in range(g):
        combos = [c + (o,) for c in combos for o in (-1, 0, 1)]
    return combos


def exact_sum(c: Column) -> Column:
    """Sum of doubles independent of summation order (via decimals)."""
    return F.sum(c.cast("decimal(38,18)")).cast("double")


def ball_weights(points: DataFrame, radius: float, dim: int | None = None) -> DataFrame:
    """Total weight within ``radius`` of every point, the point itself included."""
    pairs = radius_join(points, points, radius, dim, include_self=True, right_cols=["weight"])
    return exact_sums(pairs.withColumnRenamed("a_id", "point_id"), ["point_id"], F.col("b_weight"), "ball_weight")


def densest_ball(points: DataFrame, radius: float, dim: int | None = None) -> DataFrame:
    """The point whose ball holds the most weight; the least point_id on ties."""
    bw = ball_weights(points, radius, dim)
    best = bw.agg(F.max(F.struct(F.col("ball_weight"), (-F.col("point_id")).alias("neg"))).alias("b"))
    return best.select((-F.col("b.neg")).alias("point_id"), F.col("b.ball_weight").alias("ball_weight"))


def initial_radius_value(points: DataFrame, k: int, z: int, order: str = "point_id",
                         dim: int | None = None) -> float:
    """First radius guess: half the least non-zero distance among the first
    k+z+1 points in ``order``; falls back to the first k+z+1 distinct
    vectors, and to 0.0 when the table has a single distinct vector."""
    m = k + z + 1
    d = dim or infer_dim(points)
    first = points.orderBy(order).limit(m).select(F.col(order).alias("point_id"), "vec")
    r = _least_positive(first, d)
    if r is None:
        distinct = (points.groupBy("vec").agg(F.min(order).alias("point_id"))
                    .orderBy("point_id").limit(m))
        r = _least_positive(distinct, d)
    return 0.0 if r is None else r / 2


def _least_positive(points: DataFrame, dim: int) -> float | None:
    pairs = pairwise_distances(points, dim)
    return pairs.where(F.col("dist") > 0).agg(F.min("dist")).first()[0]


def initial_radius(points: DataFrame, k: int, z: int, dim: int | None = None) -> DataFrame:
    """One row with ``r_initial`` (see ``initial_radius_value``)."""
    if k < 1 or z < 0:
        raise ValueError("need k >= 1 and z >= 0")
    r = initial_radius_value(points, k, z, dim=dim)
    return points.sparkSession.range(1).select(F.lit(float(r)).alias("r_initial"))


def nearest_neighbor_distance(points: DataFrame, dim: int | None = None) -> DataFrame:
    """Nearest other point (least point_id on ties) and its distance, per point; nulls for a single point."""
    return nearest_neighbours(points, dim or infer_dim(points))
