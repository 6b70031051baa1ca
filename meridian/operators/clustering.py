"""k-center clustering: farthest-first traversal, weighted coresets, and
weighted k-center with z outliers (greedy cover under a doubling radius).

Data model. Points are ``point_id bigint, vec array<double>, weight
double``; ``point_id`` also fixes the order used to break every tie. Many
independent problems can be solved at once: a ``_grp`` column names the
problem (a point set, an hour), and ``part`` splits a problem for the
two-round scheme.

Farthest-first traversal runs one of two ways, with identical results:

* ``grouped``: every (problem, part) is one group of a grouped map,
  traversed with NumPy in one task. Used when a problem has more than one
  part and the largest part fits ``max_group_rows``.
* ``rounds``: passes over all parts at once, each of which finds several
  picks (see ``meridian.operators.farthest``). Used for a single part (a whole
  table never goes to one task) and for parts too large for one task.

Round two of the two-round scheme solves each problem's coreset, at most
L (k + z + 1) rows, in one task of a grouped map. The sequential solver works
on whole tables and runs as Spark jobs, each a pass over the points (see
``meridian.operators.cover``).

Ball weights never depend on summation order: whole weights are summed as
integers, others through decimals (Spark) or ``math.fsum`` (NumPy), so ties
are decided the same way on every run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.operators.cover import SLACK, greedy_covers, in_cells, units_of
from meridian.operators.distance import infer_dim, initial_radius_value
from meridian.operators.farthest import far_picks, pick_shares

# A part of this many rows takes about 100 MB of its task.
MAX_GROUP_ROWS = 250_000
# Pass as ``dim`` when problems differ in dimension: each group reads its own.
PER_GROUP = 0
# Coresets up to this many rows are solved in one task; larger ones by Spark jobs.
LOCAL_SOLVE_MAX = 12000
# Points far apart that tell which guesses must fail.
SPREAD_PICKS = 1000


def _check(k=None, z=None, parts=None, alpha=None, size=None):
    if k is not None and (isinstance(k, bool) or int(k) != k or k < 1):
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    if z is not None and (isinstance(z, bool) or int(z) != z or z < 0):
        raise ValueError(f"z must be an integer >= 0, got {z!r}")
    if parts is not None and (isinstance(parts, bool) or int(parts) != parts or parts < 1):
        raise ValueError(f"L must be an integer >= 1, got {parts!r}")
    if alpha is not None and (not math.isfinite(alpha) or alpha < 0):
        raise ValueError(f"alpha must be >= 0, got {alpha!r}")
    if size is not None and (int(size) != size or size < 1):
        raise ValueError(f"size must be an integer >= 1, got {size!r}")


def _start_key(seed):
    if seed is None:
        return F.col("point_id")
    return F.xxhash64(F.lit(int(seed)), F.col("point_id"))


def prepare(points: DataFrame, parts: int = 1, group: str | None = None) -> DataFrame:
    """Points in the shape the traversal reads: _grp, part, point_id, vec, weight."""
    weight = F.col("weight") if "weight" in points.columns else F.lit(1.0)
    grp = F.col(group).cast("string") if group else F.lit("")
    return points.select(grp.alias("_grp"),
                         F.pmod(F.col("point_id"), F.lit(parts)).cast("int").alias("part"),
                         "point_id", "vec", weight.alias("weight"))


# ---------------------------------------------------------------- traversal

TRAVERSAL_SCHEMA = T.StructType([
    T.StructField("_grp", T.StringType()), T.StructField("part", T.IntegerType()),
    T.StructField("snap", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("point_id", T.LongType()), T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("pick_d2", T.DoubleType()), T.StructField("weight", T.DoubleType()),
    T.StructField("max_d2", T.DoubleType()),
])


def _kernel(size: int, snaps: list[int], dim: int):
    """NumPy traversal of one (problem, part), as a self-contained closure.

    Emits, for every snapshot size s, one row per pick of rank <= s with
    the pick's weight and the largest squared distance of its points when
    only the first s picks exist.
    """

    def run(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("point_id", kind="stable").reset_index(drop=True)
        grp, part = str(pdf["_grp"].iloc[0]), int(pdf["part"].iloc[0])
        ids = pdf["point_id"].to_numpy()
        dim_ = dim or len(pdf["vec"].iloc[0])
        X = np.array(pdf["vec"].tolist(), dtype=np.float64).reshape(len(pdf), dim_)
        w = pdf["weight"].to_numpy(dtype=np.float64)
        cur = int(np.argmin(pdf["_start"].to_numpy()))
        best = np.full(len(ids), np.inf)
        owner = np.zeros(len(ids), dtype=np.int64)
        picks, rows, pending = [], [], list(snaps)
        cur_d2, r = None, 0
        while True:
            r += 1
            picks.append((int(ids[cur]), X[cur].tolist(), cur_d2))
            c = X[cur]
            diff = X[:, 0] - c[0]
            d2 = diff * diff
            for j in range(1, dim_):
                diff = X[:, j] - c[j]
                d2 = d2 + diff * diff
            imp = d2 < best
            best[imp] = d2[imp]
            owner[imp] = r
            nxt = int(np.argmax(best)) if r < size else -1
            done = r >= size or best[nxt] <= 0
            while pending and (pending[0] == r or (done and pending[0] > r)):
                s = pending.pop(0)
                wsum = np.bincount(owner, weights=w, minlength=r + 1)
                mx = np.zeros(r + 1)
                np.maximum.at(mx, owner, best)
                for q in range(1, r + 1):
                    pid, vec, pd2 = picks[q - 1]
                    rows.append((grp, part, s, q, pid, vec, pd2, float(wsum[q]), float(mx[q])))
            if done:
                break
            cur, cur_d2 = nxt, float(best[nxt])
        return pd.DataFrame(rows, columns=[f.name for f in TRAVERSAL_SCHEMA.fields])

    return run


def _traverse_grouped(parted: DataFrame, size: int, snaps: list[int], dim: int, seed) -> DataFrame:
    src = parted.select("_grp", "part", "point_id", "vec", "weight", _start_key(seed).alias("_start"))
    return src.groupBy("_grp", "part").applyInPandas(_kernel(size, snaps, dim), TRAVERSAL_SCHEMA)


def _traverse_rounds(parted: DataFrame, size: int, snaps: list[int], dim: int, seed) -> DataFrame:
    """Passes over all (problem, part) at once; picks reach the driver, the points never do."""
    spark = parted.sparkSession
    keys = parted.select("_grp", "part").distinct().orderBy("_grp", "part").collect()
    numbered = spark.createDataFrame([(r["_grp"], r["part"], i) for i, r in enumerate(keys)], "_grp string, part int, _gid int")
    points = (parted.join(F.broadcast(numbered), ["_grp", "part"])
              .select(F.col("_gid").alias("part"), "point_id", "vec", "weight").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        firsts = points.groupBy("part").agg(F.min(F.struct(_start_key(seed).alias("start"), "point_id", "vec")).alias("f")).collect()
        picks = far_picks(points, {r["part"]: (r["f"]["point_id"], list(r["f"]["vec"]), None) for r in firsts}, size, dim)
        shares = pick_shares(points, picks, snaps, dim, units_of(points))
    finally:
        points.unpersist()
    rows = [(key["_grp"], key["part"], s, q, pid, vec, d2, *shares.get((g, s, q), (0.0, 0.0)))
            for g, key in enumerate(keys) for s in snaps for q, (pid, vec, d2) in enumerate(picks[g][:s], start=1)]
    return spark.createDataFrame(rows, TRAVERSAL_SCHEMA)


def traverse(parted: DataFrame, size: int, snapshots=None, dim: int | None = None, seed=None,
             method: str = "auto", max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Farthest-first traversal of each (_grp, part) up to ``size`` picks.

    Returns one row per (snapshot size, problem, part, rank): the pick, its
    squared distance to the nearest earlier pick when picked (NULL for rank
    1), its weight and the largest squared distance of its points.
    """
    _check(size=size)
    snaps = sorted(set(snapshots or [size]))
    if snaps[-1] > size:
        raise ValueError("a snapshot cannot exceed the traversal size")
    d = infer_dim(parted) if dim is None else dim
    if method == "auto":
        sizes = parted.groupBy("_grp", "part").count()
        stats = (sizes.groupBy("_grp").agg(F.count(F.lit(1)).alias("parts"), F.max("count").alias("big"))
                 .agg(F.min("parts").alias("parts"), F.max("big").alias("big")).first())
        if stats["parts"] is None:
            return parted.sparkSession.createDataFrame([], TRAVERSAL_SCHEMA)
        method = "grouped" if stats["parts"] > 1 and stats["big"] <= max_group_rows else "rounds"
    if method == "grouped":
        return _traverse_grouped(parted, size, snaps, d, seed)
    if method == "rounds":
        if d != PER_GROUP:
            return _traverse_rounds(parted, size, snaps, d, seed)
        # Problems of one dimension share their jobs.
        dims = sorted(r[0] for r in parted.select(F.size("vec")).distinct().collect())
        found = [_traverse_rounds(parted.where(F.size("vec") == n), size, snaps, n, seed) for n in dims]
        return reduce(DataFrame.unionByName, found)
    raise ValueError(f"unknown method {method!r}")


def farthest_first(points: DataFrame, k: int, seed=None, dim: int | None = None,
                   method: str = "rounds") -> DataFrame:
    """k farthest-first picks over the whole table.

    Columns: rank, point_id, vec, pick_dist (NULL for rank 1), weight (points
    nearest to the pick) and radius (their largest distance to it). The
    first pick is the least point_id (or least seeded hash); each next pick
    is farthest from its nearest earlier pick, least point_id on ties; it
    stops early when every point coincides with a pick.
    """
    _check(k=k)
    tr = traverse(prepare(points), k, [k], dim, seed, method=method)
    return tr.select("rank", "point_id", "vec", F.sqrt("pick_d2").alias("pick_dist"),
                     "weight", F.sqrt("max_d2").alias("radius"))


def weighted_coreset(points: DataFrame, size: int, parts: int, seed=None, dim: int | None = None,
                     method: str = "auto") -> DataFrame:
    """Per part (point_id mod L), ``size`` farthest-first picks, each weighted
    by the total weight of the part's points nearest to it (lowest rank on
    ties); ``radius`` is the largest distance of those points to the pick."""
    _check(size=size, parts=parts)
    tr = traverse(prepare(points, parts), size, [size], dim, seed, method=method)
    return tr.select("part", "rank", "point_id", "vec", "weight", F.sqrt("max_d2").alias("radius"))


# ---------------------------------------------------------------- greedy cover


def greedy_cover(points: DataFrame, k: int, radius: float, alpha: float = 0.0, dim: int | None = None) -> DataFrame:
    """Greedy cover at a fixed radius (see ``cover.greedy_covers``): rank, point_id, uncovered_weight."""
    _check(k=k, alpha=alpha)
    if radius < 0 or not math.isfinite(radius):
        raise ValueError("radius must be finite and >= 0")
    pts = _spread(points)
    try:
        res = greedy_covers(pts, k, [float(radius)], alpha, dim or infer_dim(points))[0]
    finally:
        pts.unpersist()
    rows = [(i + 1, cid, res.uncovered_weight) for i, cid in enumerate(res.center_ids)]
    return points.sparkSession.createDataFrame(rows, "rank int, point_id bigint, uncovered_weight double")


def _spread(points: DataFrame) -> DataFrame:
    """The points kept for several passes, those of a cell together."""
    return in_cells(points).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- k-center with outliers


@dataclass
class KCenterResult:
    center_ids: list
    center_vecs: list
    r_initial: float
    r_final: float
    n_guesses: int
    uncovered_weight: float
    coreset_rows: int | None = None
    extra: dict = field(default_factory=dict)

    def centers_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, cid, vec) for i, (cid, vec) in enumerate(zip(self.center_ids, self.center_vecs))]
        return spark.createDataFrame(rows, "rank int, point_id bigint, vec array<double>")

    def summary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, cid, self.r_initial, self.r_final, self.n_guesses, self.uncovered_weight)
                for i, cid in enumerate(self.center_ids)]
        return spark.createDataFrame(rows, SOLUTION_COLUMNS)


SOLUTION_COLUMNS = ("rank int, point_id bigint, r_initial double, r_final double, n_guesses int, "
                    "uncovered_weight double")


def failing_guesses(points: DataFrame, k: int, z: float, alpha: float, r0: float, dim: int) -> int:
    """How many guesses, from ``r0`` on, leave more than ``z`` weight uncovered whatever the centers are.

    A center covers at most one of several points that lie more than twice its
    reach apart, so all but the ``k`` heaviest of them stay uncovered.
    """
    heavy = points.where("weight > 0").select(F.lit(0).alias("part"), "point_id", "vec")
    first = heavy.agg(F.min(F.struct("point_id", "vec")).alias("p")).first()["p"]
    picks = far_picks(heavy, {0: (first["point_id"], list(first["vec"]), None)}, min(2 * (k + int(z) + 1), SPREAD_PICKS), dim)[0]
    weights = dict(points.where("weight > 0").where(F.col("point_id").isin([i for i, _, _ in picks]))
                   .groupBy("point_id").agg(F.min("weight")).collect())
    guesses = 0
    for q in range(k + 1, len(picks) + 1):
        left = math.fsum(sorted(weights[i] for i, _, _ in picks[:q])[:q - k])
        apart = math.sqrt(picks[q - 1][2])
        while left > z * SLACK and apart > 2 * (3 + 4 * alpha) * math.ldexp(r0, guesses) * SLACK:
            guesses += 1
    return guesses


def weighted_kcenter_outliers(points: DataFrame, k: int, z: float, alpha: float = 0.0,
                              dim: int | None = None, batch: int = 2) -> KCenterResult:
    """Weighted k-center with z outliers over one point table, by a doubling radius.

    r starts at the initial radius; each guess grows a fresh greedy cover, and
    the first guess in doubling order leaving at most z weight uncovered wins.
    Guesses too small for any centers are counted without a cover. ``batch`` consecutive guesses share their passes over the points. Without
    any point, or any weight to cover, there are no centers.
    """
    _check(k=k, alpha=alpha)
    if z < 0:
        raise ValueError("z must be >= 0")
    pts = _spread(points)
    try:
        if pts.where("weight > 0").isEmpty():
            return KCenterResult([], [], 0.0, 0.0, 0, 0.0)
        d = dim or infer_dim(pts)
        r0 = initial_radius_value(pts, int(k), int(z), order="point_id", dim=d)
        if r0 == 0.0:
            first = pts.orderBy("point_id").select("point_id", "vec").first()
            return KCenterResult([first["point_id"]], [list(first["vec"])], 0.0, 0.0, 1, 0.0)
        units, guess = units_of(pts), failing_guesses(pts, int(k), z, alpha, r0, d)
        while True:
            radii = [math.ldexp(r0, guess + i) for i in range(batch)]
            for i, res in enumerate(greedy_covers(pts, k, radii, alpha, d, units)):
                if res.uncovered_weight <= z:
                    return KCenterResult(res.center_ids, res.center_vecs, r0, radii[i], guess + i + 1, res.uncovered_weight)
            guess += batch
    finally:
        pts.unpersist()


def _local_solver(k: int, z: float, alpha: float, dim: int):
    """Round two in one task: the NumPy greedy cover under a doubling radius.

    Works on one coreset, whose size is bounded by L (k + z + 1), in the
    order of its ``key`` (part, then rank). Distances are computed in row
    blocks, coordinate by coordinate, exactly as the column expressions do,
    once per solve: each pair keeps the first guess whose (1 + 2 alpha) r
    holds it, so a guess reads its adjacency off that matrix. Ball weights come from
    a matrix-vector product; when a few candidates come within rounding of
    the best with different sums, their balls are summed exactly
    (``math.fsum``) so the choice does not depend on summation order.
    """

    def run(pdf):
        import math

        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("key", kind="stable").reset_index(drop=True)
        grp = str(pdf["_grp"].iloc[0])
        k_, z_ = (int(pdf["_k"].iloc[0]), float(pdf["_z"].iloc[0])) if "_k" in pdf else (k, z)
        ids = pdf["point_id"].to_numpy()
        dim_ = dim or len(pdf["vec"].iloc[0])
        X = np.array(pdf["vec"].tolist(), dtype=np.float64).reshape(len(pdf), dim_)
        w = pdf["weight"].to_numpy(dtype=np.float64)
        m = len(ids)
        block = 512
        whole = bool(np.all(w == np.floor(w))) and float(w.sum()) < 2.0 ** 52

        def exact(values):
            return float(values.sum()) if whole else math.fsum(values.tolist())

        def dist_rows(rows, cols):
            diff = rows[:, None, 0] - cols[None, :, 0]
            acc = diff * diff
            for j in range(1, dim_):
                diff = rows[:, None, j] - cols[None, :, j]
                acc = acc + diff * diff
            return np.sqrt(acc)

        def least_positive(P):
            best = None
            for s0 in range(0, len(P), block):
                D = dist_rows(P[s0:s0 + block], P)
                ii, jj = np.nonzero(D > 0)
                keep = jj > ii + s0
                if keep.any():
                    v = float(D[ii[keep], jj[keep]].min())
                    best = v if best is None else min(best, v)
            return best

        first = int(k_ + z_ + 1)
        r0 = least_positive(X[:first])
        if r0 is None:
            _, idx = np.unique(X, axis=0, return_index=True)
            r0 = least_positive(X[np.sort(idx)[:first]])
        if r0 is None:
            rows = [(grp, 1, int(ids[0]), X[0].tolist(), 0.0, 0.0, 1, 0.0)]
        else:
            r0 = r0 / 2
            r, g = r0, 1
            # G[a, b] is the first guess (0-based) whose (1 + 2 alpha) r takes
            # b into a's ball; r doubles exactly, so the test stays D <= base 2^g.
            base = (1 + 2 * alpha) * r0
            G = np.empty((m, m), dtype=np.int8)
            for s0 in range(0, m, block):
                D = dist_rows(X[s0:s0 + block], X)
                with np.errstate(divide="ignore"):
                    gi = np.ceil(np.log2(np.maximum(D, np.finfo(np.float64).tiny) / base))
                gi = np.clip(gi, 0, 2000)
                gi = np.where(D > np.ldexp(base, gi.astype(np.int64)), gi + 1, gi)
                gi = np.where((gi > 0) & (D <= np.ldexp(base, (gi - 1).astype(np.int64))), gi - 1, gi)
                if gi.max() > 126 and G.dtype == np.int8:
                    G = G.astype(np.int16)
                G[s0:s0 + block] = np.minimum(gi, 32000).astype(G.dtype)
            while True:
                r2 = (3 + 4 * alpha) * r
                unc = np.ones(m, dtype=bool)
                picks = []
                # Ball weights start full and lose the weight of each newly
                # covered point; A is symmetric, so rows stand for columns.
                gg = g - 1
                balls = np.concatenate([(G[s0:s0 + block] <= gg).astype(np.float64) @ w
                                        for s0 in range(0, m, block)])
                while len(picks) < k_ and exact(w[unc]) > 0:
                    c = int(np.argmax(balls))
                    top = balls[c]
                    if not whole:
                        near = np.nonzero(balls >= top - 1e-9 * max(1.0, abs(top)))[0]
                        if len(near) > 1 and np.any(balls[near] != top):
                            sums = [exact(w[(G[i] <= gg) & unc]) for i in near]
                            c = int(near[int(np.argmax(sums))])
                    picks.append(c)
                    gone = np.nonzero(unc & (dist_rows(X[c:c + 1], X)[0] <= r2))[0]
                    unc[gone] = False
                    for s0 in range(0, len(gone), block):
                        rows_ = gone[s0:s0 + block]
                        balls -= w[rows_] @ (G[rows_] <= gg).astype(np.float64)
                left = exact(w[unc])
                if left <= z_:
                    break
                r *= 2
                g += 1
            rows = [(grp, i + 1, int(ids[c]), X[c].tolist(), r0, r, g, left) for i, c in enumerate(picks)]
        out = pd.DataFrame(rows, columns=["_grp", "rank", "point_id", "vec", "r_initial", "r_final",
                                          "n_guesses", "uncovered_weight"])
        if "_k" in pdf:
            out["k"], out["z"] = k_, int(z_)
        return out

    return run


SOLVED_SCHEMA = ("_grp string, rank int, point_id bigint, vec array<double>, r_initial double, "
                 "r_final double, n_guesses int, uncovered_weight double")


def solve_coresets(coresets: DataFrame, k: int, z: float, alpha: float, dim: int,
                   max_rows: int, local_max: int = LOCAL_SOLVE_MAX) -> DataFrame:
    """Round two for every problem: weighted k-center with outliers over its
    coreset rows (_grp, part, rank, point_id, vec, weight) in (part, rank)
    order. ``max_rows`` bounds a coreset's rows; when it fits ``local_max``
    each coreset is solved in one task, otherwise by Spark jobs."""
    keyed = coresets.select("_grp", (F.col("part").cast("long") * F.lit(1 << 31) + F.col("rank")).alias("key"),
                            "point_id", "vec", "weight")
    if max_rows <= local_max:
        return keyed.groupBy("_grp").applyInPandas(_local_solver(k, z, alpha, dim), SOLVED_SCHEMA)
    spark = coresets.sparkSession
    out = []
    for g in [r["_grp"] for r in keyed.select("_grp").distinct().collect()]:
        one = keyed.where(F.col("_grp") == g).persist()
        try:
            res = weighted_kcenter_outliers(one.select(F.col("key").alias("point_id"), "vec", "weight"),
                                            k, z, alpha, dim)
            back = dict(one.where(F.col("key").isin(res.center_ids)).select("key", "point_id").collect())
        finally:
            one.unpersist()
        out += [(g, i + 1, back[c], v, res.r_initial, res.r_final, res.n_guesses, res.uncovered_weight)
                for i, (c, v) in enumerate(zip(res.center_ids, res.center_vecs))]
    return spark.createDataFrame(out, SOLVED_SCHEMA)


def grouped_kcenter_outliers(points: DataFrame, k: int, z: int, parts: int, alpha: float = 2.0,
                             group: str | None = None, seed=None, dim: int | None = None,
                             method: str = "auto", zs: list[int] | None = None,
                             ks: list[int] | None = None) -> DataFrame:
    """Two-round k-center with z outliers for every problem of ``group`` at once.

    Round 1 is one traversal over all (problem, part); round 2 one solve
    per problem. Several (k, z) settings can share the traversal, because a
    shorter traversal is a prefix of a longer one: ``ks`` or ``zs`` list
    the settings, and the result carries ``k`` and ``z`` columns. The
    result is persisted; the caller unpersists it.
    """
    settings = [(kk, z) for kk in ks] if ks else [(k, zz) for zz in zs] if zs else [(k, z)]
    for kk, zz in settings:
        _check(k=kk, z=zz, parts=parts, alpha=alpha)
    d = infer_dim(points) if dim is None else dim
    sizes = sorted({kk + zz + 1 for kk, zz in settings})
    parted = prepare(points, parts, group).persist(StorageLevel.MEMORY_AND_DISK)
    tr = None
    try:
        tr = traverse(parted, sizes[-1], sizes, d, seed, method=method).persist(StorageLevel.MEMORY_AND_DISK)
        biggest = parts * max(kk + zz + 1 for kk, zz in settings)
        tagged = None
        for kk, zz in settings:
            cs = tr.where(F.col("snap") == kk + zz + 1).withColumn("_k", F.lit(kk)).withColumn("_z", F.lit(zz))
            tagged = cs if tagged is None else tagged.unionByName(cs)
        n_rows = tagged.groupBy("_grp", F.col("_k").alias("k"), F.col("_z").alias("z")) \
            .agg(F.count(F.lit(1)).alias("coreset_rows"))
        if biggest <= LOCAL_SOLVE_MAX:
            # Every (setting, problem) is one group of a single grouped map.
            keyed = tagged.select("_grp", "_k", "_z", (F.col("part").cast("long") * F.lit(1 << 31)
                                                        + F.col("rank")).alias("key"), "point_id", "vec", "weight")
            solved = keyed.groupBy("_k", "_z", "_grp").applyInPandas(
                _local_solver(k, z, alpha, d), SOLVED_SCHEMA + ", k int, z int")
        else:
            solved = None
            for kk, zz in settings:
                cs = tr.where(F.col("snap") == kk + zz + 1)
                one = (solve_coresets(cs, kk, zz, alpha, d, parts * (kk + zz + 1))
                       .withColumn("k", F.lit(kk)).withColumn("z", F.lit(zz)))
                solved = one if solved is None else solved.unionByName(one)
        result = solved.join(n_rows, ["_grp", "k", "z"]).persist()
        result.count()
    finally:
        parted.unpersist()
        if tr is not None:
            tr.unpersist()
    return result


def kcenter_outliers(points: DataFrame, k: int, z: int, parts: int, alpha: float = 2.0, seed=None,
                     dim: int | None = None, method: str = "auto") -> KCenterResult:
    """Two-round k-center with z outliers over one table.

    Round 1: a weighted coreset of k+z+1 farthest-first picks per part.
    Round 2: weighted k-center with outliers over the coreset in (part,
    rank) order, which decides ties and the first radius. Centers are
    reported by their input point_id.
    """
    solved = grouped_kcenter_outliers(points, k, z, parts, alpha, None, seed, dim, method)
    rows = sorted(solved.collect(), key=lambda r: r["rank"])
    solved.unpersist()
    if not rows:
        return KCenterResult([], [], 0.0, 0.0, 0, 0.0, 0)
    head = rows[0]
    return KCenterResult([r["point_id"] for r in rows], [list(r["vec"]) for r in rows],
                         head["r_initial"], head["r_final"], head["n_guesses"], head["uncovered_weight"],
                         head["coreset_rows"])
