"""Rolling hot spots, restarts and the optimality gap. All pickups are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from meridian.operators import clustering as C
from meridian.operators import distance as D
from meridian.plans.hotspot_jobs import (daily_coresets, farthest_picks, kcenter_optimality_gap_job, kcenter_restarts_job,
                                         rolling_hotspots_job, window_hotspots)
from meridian.sources.points import pickup_points
from meridian.sources.tables import PICKUPS_SCHEMA, read_pickups

POINTS = "point_id long, vec array<double>, day date"


def made_up(seed, ids, days=6):
    rng = random.Random(seed)
    return [(i, [rng.gauss(i % 3, 0.05), rng.gauss(-(i % 2), 0.05)], dt.date(2025, 3, 1 + (i * 7) % days)) for i in ids]


def test_new_pickups_change_only_the_windows_that_hold_their_day(spark):
    rows = made_up(1, range(300), days=12)
    late = [(1000 + i, [50.0 + i, 50.0], dt.date(2025, 3, 5)) for i in range(9)]
    solved = []
    for table in (rows, rows + late):
        coresets = daily_coresets(spark.createDataFrame(table, POINTS), 2, 1)
        got = {}
        for r in window_hotspots(coresets, 2, 1, 2.0, 3).collect():
            got.setdefault(r.day, set()).add((r["rank"], r.point_id, r.r_final))
        solved.append(got)
    changed = {day.day for day in solved[0] if solved[0][day] != solved[1][day]}
    assert changed and changed <= {5, 6, 7}


def test_windows_of_one_day_equal_a_solve_of_that_day(spark):
    points = spark.createDataFrame(made_up(2, range(200)), POINTS)
    spots = window_hotspots(daily_coresets(points, 3, 2), 3, 2, 2.0, 1).collect()
    day = dt.date(2025, 3, 4)
    alone = C.kcenter_outliers(points.where(F.col("day") == day).drop("day"), 3, 2, 1, 2.0, dim=2)
    assert [r.point_id for r in sorted(spots, key=lambda r: r["rank"]) if r.day == day] == alone.center_ids


@pytest.mark.parametrize("pool", [3, 40, 10_000])
def test_picks_in_few_jobs_equal_one_by_one(spark, pool):
    # Points on a small grid tie often and coincide.
    rng = random.Random(pool)
    rows = [(i, [float(rng.randint(0, 9)), float(rng.randint(0, 9))]) for i in range(300)]
    points = spark.createDataFrame(rows, "point_id long, vec array<double>")
    want, best = [rows[0]], {i: math.inf for i, _ in rows}
    dists = [None]
    while len(want) < 25:
        for i, v in rows:
            best[i] = min(best[i], math.dist(v, want[-1][1]) ** 2)
        at = min(rows, key=lambda r: (-round(best[r[0]]), r[0]))
        want.append(at)
        dists.append(math.sqrt(round(best[at[0]])))
    assert farthest_picks(points, 25, 2, pool) == [(i, v, d) for (i, v), d in zip(want, dists)]
    few = spark.createDataFrame([(5, [1.0, 1.0]), (4, [1.0, 1.0]), (9, [4.0, 5.0])], "point_id long, vec array<double>")
    assert farthest_picks(few, 10, 2, pool) == [(4, [1.0, 1.0], None), (9, [4.0, 5.0], 5.0)]
    assert farthest_picks(few.limit(0), 10, 2, pool) == []


def test_gap_and_restarts_agree_with_their_parts(spark, sf0001):
    points = pickup_points(read_pickups(spark, sf0001))
    gap = kcenter_optimality_gap_job(spark, sf0001, 4, 10, 2).first()
    picks = C.farthest_first(points, 15, dim=2).collect()
    assert gap.lower_bound == max(p["pick_dist"] for p in picks if p["rank"] == 15) / 2 > 0
    assert gap.objective >= gap.lower_bound and gap.ratio == gap.objective / gap.lower_bound
    runs = kcenter_restarts_job(spark, sf0001, 4, 10, 2, seeds=(3, 8)).collect()
    assert [r.seed for r in runs] == [3, 8] and sum(r.is_best for r in runs) == 1
    assert min(r.objective for r in runs) == next(r.objective for r in runs if r.is_best)
    for r in runs:
        assert [i % 2 for i in r.start_ids] == [0, 1]
        coreset = C.weighted_coreset(points, 15, 2, r.seed, dim=2).where("rank = 1").orderBy("part").collect()
        assert [c.point_id for c in coreset] == r.start_ids
        centers = {p.point_id: p.vec for p in points.where(F.col("point_id").isin(r.center_ids)).collect()}
        assert D.kcenter_objective(points, [centers[i] for i in r.center_ids], 10).first()[0] == r.objective
    with pytest.raises(ValueError):
        kcenter_restarts_job(spark, sf0001, seeds=(1, 1))


def test_no_pickups_give_no_hot_spots(spark, scratch_dir):
    spark.createDataFrame([(1, None, None, 2.0, None), (2, None, float("nan"), 2.0, "B1")], PICKUPS_SCHEMA).write.parquet(
        f"{scratch_dir}/pickups.parquet")
    assert rolling_hotspots_job(spark, scratch_dir).count() == 0
    gap = kcenter_optimality_gap_job(spark, scratch_dir).first()
    assert (gap.objective, gap.lower_bound, gap.ratio) == (0.0, 0.0, None)
    assert {r.objective for r in kcenter_restarts_job(spark, scratch_dir).collect()} == {0.0}
