"""Clustering operators against hand-checked goldens and brute-force versions."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import clustering as C
from meridian.operators import cover
from meridian.operators import distance as D

# Two small planar point sets: three tight clusters of four points, two near
# outliers, and one (set A) or two (set B) far outliers.
SET_A = [(1, 1), (1.1, 1.1), (0.9, 0.9), (1, 0.9), (4, 1), (4.1, 1.1), (3.9, 0.9), (4, 0.9),
         (1, 4), (1.1, 4.1), (0.9, 3.9), (1, 3.9), (2, 2), (2.2, 2), (4, 4)]
SET_B = SET_A[:4] + [(10, 1), (10.1, 1.1), (9.9, 0.9), (10, 0.9), (1, 10), (1.1, 10.1), (0.9, 9.9),
                     (1, 9.9), (2, 2), (2.2, 2), (50, 50), (-50, -50)]


def frame(spark, pts, weights=None):
    rows = [(i, [float(x) for x in p], float(weights[i]) if weights else 1.0) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "point_id bigint, vec array<double>, weight double")


@pytest.mark.parametrize("pts,k,z,r_final,guesses,centers,unc,obj", [
    (SET_A, 3, 3, 0.05, 1, [0, 4, 8], 3, 0.141421),
    (SET_A, 3, 1, 0.8, 5, [0, 4, 8], 1, 1.562050),
    (SET_A, 3, 0, 1.6, 6, [0], 0, 4.242641),
    (SET_A, 3, 2, 0.8, 5, [0, 4, 8], 1, 1.414214),
    (SET_B, 3, 3, 0.8, 5, [0, 4, 8], 2, 1.414214),
])
def test_sequential_goldens(spark, pts, k, z, r_final, guesses, centers, unc, obj):
    df = frame(spark, pts)
    res = C.weighted_kcenter_outliers(df, k, z, 0.0)
    assert res.r_initial == pytest.approx(0.05, abs=1e-9)
    assert res.r_final == pytest.approx(r_final, abs=1e-9)
    assert res.n_guesses == guesses
    assert res.center_ids == centers
    assert res.uncovered_weight == unc
    assert D.kcenter_objective(df, res.center_vecs, z).first()[0] == pytest.approx(obj, abs=1e-6)
    assert res.r_final == pytest.approx(res.r_initial * 2 ** (res.n_guesses - 1))


@pytest.mark.parametrize("method", ["grouped", "rounds"])
def test_two_round_golden(spark, method):
    df = frame(spark, SET_B)
    cs = C.weighted_coreset(df, 7, 1, method=method).orderBy("rank").collect()
    assert [(r.point_id, r.weight) for r in cs] == [(0, 4), (15, 1), (14, 1), (5, 1), (9, 4), (13, 2), (6, 3)]
    res = C.kcenter_outliers(df, 3, 3, 1, 2.0, method=method)
    assert res.r_initial == pytest.approx(0.141421, abs=1e-6)
    assert res.r_final == pytest.approx(0.282843, abs=1e-6)
    assert (res.n_guesses, res.uncovered_weight, res.center_ids) == (2, 2.0, [0, 5, 9])
    assert D.kcenter_objective(df, res.center_vecs, 3).first()[0] == pytest.approx(1.414214, abs=1e-6)


def test_round_two_engines_agree(spark):
    df = frame(spark, SET_B)
    tr = C.traverse(C.prepare(df, 2), 7, [7], 2).persist()
    local = C.solve_coresets(tr, 3, 3, 2.0, 2, 14).orderBy("rank").collect()
    jobs = C.solve_coresets(tr, 3, 3, 2.0, 2, 14, local_max=0).orderBy("rank").collect()
    assert [(r.point_id, r.r_final, r.n_guesses, r.uncovered_weight) for r in local] == \
        [(r.point_id, r.r_final, r.n_guesses, r.uncovered_weight) for r in jobs]


def random_points(n, dim, seed, dup_every=7, scale=10.0):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i and i % dup_every == 0:
            pts.append(pts[rnd.randrange(len(pts))])
        else:
            pts.append(tuple(round(rnd.uniform(-scale, scale), 2) for _ in range(dim)))
    return pts


def brute_traversal(pts, ids, size):
    """Farthest-first in plain Python: least id first, least id on ties."""
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    d2 = lambda a, b: sum((x - y) * (x - y) for x, y in zip(a, b))
    best = {i: math.inf for i in order}
    owner = {}
    picks = [order[0]]
    while True:
        c = pts[picks[-1]]
        for i in order:
            v = d2(pts[i], c)
            if v < best[i]:
                best[i], owner[i] = v, len(picks)
        if len(picks) == size:
            break
        far = max(order, key=lambda i: (best[i], -ids[i]))
        if best[far] <= 0:
            break
        picks.append(far)
    weights = [sum(1 for i in order if owner[i] == r + 1) for r in range(len(picks))]
    return [ids[p] for p in picks], weights


def test_traversal_paths_agree_with_brute_force(spark):
    pts = random_points(120, 3, 1)
    df = frame(spark, pts)
    parts = 3
    want = {}
    for p in range(parts):
        idx = [i for i in range(len(pts)) if i % parts == p]
        ids, w = brute_traversal([pts[i] for i in idx], idx, 9)
        want[p] = list(zip(ids, w))
    for method in ("grouped", "rounds"):
        got = C.weighted_coreset(df, 9, parts, method=method).collect()
        by_part = {}
        for r in sorted(got, key=lambda r: (r.part, r.rank)):
            by_part.setdefault(r.part, []).append((r.point_id, int(r.weight)))
        assert by_part == want, method


def test_farthest_first_two_approximation(spark):
    pts = random_points(9, 2, 5, dup_every=100)
    df = frame(spark, pts)
    picks = C.farthest_first(df, 3).orderBy("rank").collect()
    radius = max(r.radius for r in picks)
    d = lambda a, b: math.dist(a, b)
    best = min(max(min(d(p, pts[c]) for c in combo) for p in pts)
               for combo in itertools.combinations(range(len(pts)), 3))
    assert radius <= 2 * best + 1e-12
    dists = [r.pick_dist for r in picks[1:]]
    assert dists == sorted(dists, reverse=True)


def test_parts_smaller_than_coreset(spark):
    df = frame(spark, [(0, 0), (0, 0), (1, 1)])
    cs = C.weighted_coreset(df, 5, 4).collect()
    assert sum(r.weight for r in cs) == 3
    assert len({(r.part, r.point_id) for r in cs}) == len(cs)


def test_identical_points_give_one_center(spark):
    df = frame(spark, [(2, 2)] * 6)
    res = C.weighted_kcenter_outliers(df, 2, 1, 0.0)
    assert (res.center_ids, res.r_initial, res.r_final, res.uncovered_weight) == ([0], 0.0, 0.0, 0.0)


def test_objective_is_zero_when_z_covers_everything(spark):
    df = frame(spark, SET_A[:3])
    assert D.kcenter_objective(df, [(0.0, 0.0)], 3).first()[0] == 0.0


@pytest.mark.parametrize("k,z,parts,alpha", [(0, 1, 1, 0), (1, -1, 1, 0), (1, 1, 0, 0), (1, 1, 1, -1)])
def test_bad_parameters_raise(spark, k, z, parts, alpha):
    with pytest.raises(ValueError):
        C.kcenter_outliers(frame(spark, SET_A), k, z, parts, alpha)


def test_isolated_heavy_point_is_covered(spark):
    pts = [(0, 0), (0.1, 0), (100, 100)]
    df = frame(spark, pts, weights=[1, 1, 3])
    res = C.weighted_kcenter_outliers(df, 2, 2, 0.0)
    assert 2 in res.center_ids


def brute_force_cover(pts, weights, k, r, alpha):
    left, picks = dict(enumerate(weights)), []
    while len(picks) < k and math.fsum(left.values()) > 0:
        ball = {i: math.fsum(w for j, w in left.items() if math.dist(p, pts[j]) <= (1 + 2 * alpha) * r) for i, p in enumerate(pts)}
        picks.append(max(ball, key=lambda i: (ball[i], -i)))
        left = {j: w for j, w in left.items() if math.dist(pts[picks[-1]], pts[j]) > (3 + 4 * alpha) * r}
    return picks, math.fsum(left.values())


@pytest.mark.parametrize("listed,pivots", [(1000, 9), (25, 9)])
def test_greedy_covers_match_brute_force(spark, monkeypatch, listed, pivots):
    monkeypatch.setattr(cover, "LISTED_SITES", listed)
    monkeypatch.setattr(cover, "PIVOTS", pivots)
    pts = random_points(60, 2, 5, dup_every=5, scale=3.0)
    rnd = random.Random(listed)
    weights = [rnd.choice([1.0, 0.1, 0.2, 0.3, 2.5, 0.0, 1e-19, 1e17]) for _ in pts]
    radii = [0.2, 0.8]
    found = cover.greedy_covers(frame(spark, pts, weights).persist(), 4, radii, 0.5, 2)
    assert [(c.center_ids, c.uncovered_weight) for c in found] == [brute_force_cover(pts, weights, 4, r, 0.5) for r in radii]


def test_cells_leave_out_most_sites_of_a_large_cover(spark, monkeypatch):
    monkeypatch.setattr(cover, "LISTED_SITES", 1600)
    monkeypatch.setattr(cover, "PIVOTS", 256)
    rnd = random.Random(3)
    # One crowd is heavier than all others, so only its middle can hold the heaviest ball.
    pts = [(100.0 * g + rnd.gauss(0, 2), rnd.gauss(0, 2)) for g in range(20) for _ in range(200 if g else 800)]
    listed, ball_sums = [], cover.GreedyCovers.ball_sums
    monkeypatch.setattr(cover.GreedyCovers, "ball_sums",
                        lambda self, sites, live: listed.append(len(sites)) or ball_sums(self, sites, live))
    found = cover.greedy_covers(frame(spark, pts).persist(), 1, [3.0], 0.0, 2)[0]
    picks, left = brute_force_cover(pts, [1.0] * len(pts), 1, 3.0, 0.0)
    assert (found.center_ids, found.uncovered_weight) == (picks, left)
    assert sum(listed) < len(pts) / 4


def test_nothing_to_cover(spark):
    df = frame(spark, [(0, 0), (1, 1)], weights=[0, 0])
    assert C.greedy_cover(df, 2, 1.0, 0.0).count() == 0
    assert C.weighted_kcenter_outliers(df, 2, 0, 0.0).center_ids == []


def test_greedy_cover_counts_own_ball(spark):
    df = frame(spark, [(0, 0), (3, 4)])
    out = C.greedy_cover(df, 1, 5.0, 0.0).collect()
    assert out[0].point_id == 0 and out[0].uncovered_weight == 0.0


def test_grouped_sets_equal_separate_solves(spark, sf001):
    from meridian.plans.point_jobs import grouped_kcenter_job
    from meridian.sources.points import weighted_set
    from meridian.sources.tables import read_weighted_points
    from meridian.functions.vectors import SET_DIMENSIONS
    got = {}
    for r in grouped_kcenter_job(spark, sf001).collect():
        got.setdefault(r.set_name, []).append((r.rank, r.point_id, r.r_final))
    wp = read_weighted_points(spark, sf001)
    for name, d in SET_DIMENSIONS.items():
        res = C.kcenter_outliers(weighted_set(wp, name), 5, 6, 4, 2.0, dim=d)
        want = [(i + 1, c, res.r_final) for i, c in enumerate(res.center_ids)]
        assert sorted(got[name]) == want, name


def test_hours_equal_separate_solves(spark, sf001):
    from meridian.plans.point_jobs import pickup_hotspots_by_hour_job
    from meridian.functions.time import utc_hour
    from meridian.sources.points import pickup_points
    from meridian.sources.tables import read_pickups
    got = {}
    for r in pickup_hotspots_by_hour_job(spark, sf001).collect():
        got.setdefault(r.hour, []).append((r.rank, r.point_id))
    pts = pickup_points(read_pickups(spark, sf001), extra={"hour": utc_hour(F.first("pickup_ts"))})
    for hour in (0, 7, 13):
        res = C.kcenter_outliers(pts.where(F.col("hour") == hour), 5, 20, 4, 2.0, dim=2)
        assert sorted(got[hour]) == [(i + 1, c) for i, c in enumerate(res.center_ids)], hour


def test_hotspot_drift_matches_separate_solves(spark, sf001):
    from meridian.functions.time import utc_timestamp
    from meridian.plans.point_jobs import hotspot_drift_job
    from meridian.sources.points import pickup_points
    from meridian.sources.tables import read_pickups
    got = sorted(hotspot_drift_job(spark, sf001).collect(), key=lambda r: r.rank)
    pts = pickup_points(read_pickups(spark, sf001), extra={"pickup_ts": F.first("pickup_ts")})
    split = utc_timestamp("2025-07-01")
    early = C.kcenter_outliers(pts.where(F.col("pickup_ts") < split), 14, 100, 8, 2.0, dim=2)
    late = C.kcenter_outliers(pts.where(F.col("pickup_ts") >= split), 14, 100, 8, 2.0, dim=2)
    assert [r.point_id for r in got] == late.center_ids
    for r, v in zip(got, late.center_vecs):
        best = min((math.dist(v, e), i + 1) for i, e in enumerate(early.center_vecs))
        assert r.earlier_rank == best[1]
        assert r.drift == pytest.approx(best[0], abs=1e-12)


def test_sets_of_any_size_and_dimension_together(spark):
    sets = {"line": random_points(30, 1, 4), "space": random_points(25, 3, 5), "one": [(2.0, 7.0)]}
    rows = [(name, i, [float(x) for x in p], 1.0) for name, pts in sets.items() for i, p in enumerate(pts)]
    points = spark.createDataFrame(rows, "set_name string, point_id long, vec array<double>, weight double")
    found = {}
    for method in ("auto", "grouped", "rounds"):
        solved = C.grouped_kcenter_outliers(points, 3, 2, 4, group="set_name", dim=C.PER_GROUP, method=method)
        found[method] = sorted((r["_grp"], r["rank"], r["point_id"], round(r["r_final"], 9)) for r in solved.collect())
        solved.unpersist()
    assert found["auto"] == found["grouped"] == found["rounds"]
    assert {row[0] for row in found["auto"]} == set(sets)


def test_guesses_that_must_fail_are_only_counted(spark, monkeypatch):
    # Made-up points: a dense crowd and ten far ones, of which two may stay uncovered.
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 2)], 1.0) for i in range(200)]
    rows += [(200 + i, [1000.0 * (i + 1), 500.0 * (i % 3)], 1.0) for i in range(10)]
    points = spark.createDataFrame(rows, "point_id long, vec array<double>, weight double")
    grown = []
    covers = C.greedy_covers
    monkeypatch.setattr(C, "greedy_covers", lambda p, k, radii, *a: grown.extend(radii) or covers(p, k, radii, *a))
    found = C.weighted_kcenter_outliers(points, 3, 2, 0.0, 2)
    assert len(grown) < found.n_guesses
    monkeypatch.setattr(C, "failing_guesses", lambda *a: 0)
    assert C.weighted_kcenter_outliers(points, 3, 2, 0.0, 2) == found


def test_large_parts_never_go_to_one_task(spark, monkeypatch):
    points = spark.range(600_000).select(F.col("id").alias("point_id"), F.array(F.sin("id"), F.cos("id")).alias("vec"))
    grouped = C.weighted_coreset(points, 4, 2, dim=2, method="grouped").collect()
    monkeypatch.setattr(C, "_traverse_grouped", None)
    found = C.weighted_coreset(points, 4, 2, dim=2).collect()
    assert sorted(found) == sorted(grouped) and sum(r.weight for r in found) == 600_000
