"""Distance joins against brute-force versions on small built rows."""

import math
import random

import pytest
from meridian.operators import distance as D
from meridian.operators import neighbours

from .test_clustering import frame, random_points


def brute_pairs(pts, radius):
    return {(i, j) for i in range(len(pts)) for j in range(len(pts))
            if math.sqrt(sum((a - b) * (a - b) for a, b in zip(pts[i], pts[j]))) <= radius}


@pytest.mark.parametrize("dim,radius", [(2, 1.5), (3, 2.5), (8, 9.0), (2, 0.0)])
def test_radius_join_equals_filtered_product(spark, dim, radius):
    pts = random_points(80, dim, dim, dup_every=5, scale=5.0)
    df = frame(spark, pts)
    got = {(r.a_id, r.b_id) for r in D.radius_join(df, df, radius, dim).collect()}
    assert got == brute_pairs(pts, radius)
    no_self = {(r.a_id, r.b_id) for r in D.radius_join(df, df, radius, dim, include_self=False).collect()}
    assert no_self == {p for p in got if p[0] != p[1]}


def test_radius_join_inclusive_bound(spark):
    df = frame(spark, [(0, 0), (3, 4)])
    got = {(r.a_id, r.b_id) for r in D.radius_join(df, df, 5.0, 2, include_self=False).collect()}
    assert got == {(0, 1), (1, 0)}


def test_pairwise_distances_blocks(spark):
    pts = random_points(60, 4, 3)
    df = frame(spark, pts)
    got = {(r.a_id, r.b_id): r.dist for r in D.pairwise_distances(df, 4, block_rows=7).collect()}
    assert len(got) == 60 * 59 // 2
    for (a, b), d in got.items():
        assert a < b
        assert d == pytest.approx(math.dist(pts[a], pts[b]), abs=1e-12)


def test_nearest_neighbor_brute_force(spark):
    pts = random_points(70, 3, 9, dup_every=11, scale=4.0) + [(1000.0, 1000.0, 1000.0)]
    df = frame(spark, pts)
    got = {r.point_id: (r.nn_id, r.nn_dist) for r in D.nearest_neighbor_distance(df, 3).collect()}
    for i, p in enumerate(pts):
        best = min((math.dist(p, q), j) for j, q in enumerate(pts) if j != i)
        assert got[i][0] == best[1]
        assert got[i][1] == pytest.approx(best[0], abs=1e-9)


def test_nearest_neighbor_in_another_cell(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 6)
    # Ties on a lattice, positions held by several points, and one far away.
    pts = [(x, y, 0) for x in range(8) for y in range(8)] + random_points(60, 3, 5, scale=4.0) + [(0, 0, 0), (0, 0, 0), (3, 3, 0), (900, 0, 0)]
    got = {r.point_id: (r.nn_dist, r.nn_id) for r in D.nearest_neighbor_distance(frame(spark, pts), 3).collect()}

    def apart(p, q):
        x, y, z = (a - b for a, b in zip(p, q))
        return math.sqrt(x * x + y * y + z * z)

    assert got == {i: min((apart(p, q), j) for j, q in enumerate(pts) if j != i) for i, p in enumerate(pts)}


def test_nearest_neighbor_single_point(spark):
    got = D.nearest_neighbor_distance(frame(spark, [(1, 2)]), 2).collect()
    assert got[0].nn_id is None and got[0].nn_dist is None


def test_assign_nearest_ties_go_to_first_center(spark):
    df = frame(spark, [(0, 0), (2, 0)])
    got = {r.point_id: r.center_rank for r in D.assign_nearest(df, [(1, 0), (1, 0), (-1, 0)]).collect()}
    assert got == {0: 1, 1: 1}


def test_assign_nearest_does_not_shuffle(spark, sf001):
    from meridian.sources.points import pickup_points
    from meridian.sources.tables import read_pickups
    pts = pickup_points(read_pickups(spark, sf001))
    plan = D.assign_nearest(pts, [(44.5, 11.3), (44.6, 11.4)])._jdf.queryExecution().executedPlan().toString()
    # The only exchange is the one that folds re-sent rows into one point.
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_objectives_in_one_scan_match_single(spark):
    pts = random_points(90, 2, 13, dup_every=5)
    df = frame(spark, pts)
    sets = {"a": [(0, 0)], "b": [(1, 1), (-3, 2)], "c": [(5, 5), (0, 0), (-5, -5)]}
    zs = {"a": 0, "b": 7, "c": 200}
    got = D.kcenter_objectives(df, sets, zs)
    for key, cs in sets.items():
        assert got[key] == D.kcenter_objective(df, cs, zs[key]).first()[0]
