"""Exact sums of any doubles, and products bought together. All rows are made up for the tests."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from meridian.functions.sums import exact_sums
from meridian.operators.distance import ball_weights, densest_ball


def test_sums_equal_exact_ones_for_every_range(spark):
    rng = random.Random(7)
    groups = {0: [5e-324, 1e-300, 1e300], 1: [0.1] * 1000, 2: [0.0], 3: [1e308, 1e308], 4: [2.0 ** -1074 * 3],
              5: [2.0 ** 53, 1.0, 1.0], 6: [1.7976931348623157e308]}
    for g in range(7, 60):
        groups[g] = [math.ldexp(rng.random(), rng.choice([rng.randint(-1070, 1000), rng.randint(-40, 40)])) for _ in range(40)]
    rows = [(g, x) for g, xs in groups.items() for x in xs] + [(2, None)]
    rng.shuffle(rows)
    got = exact_sums(spark.createDataFrame(rows, "g int, x double").repartition(6), ["g"], F.col("x"), "s").collect()
    want = {g: math.inf if g == 3 else math.fsum(xs) for g, xs in groups.items()}
    assert {r.g: r.s for r in got} == want


def test_balls_of_huge_and_tiny_weights(spark):
    points = spark.createDataFrame([(1, [0.0, 0.0], 1e21), (2, [0.5, 0.0], 1e-19), (3, [9.0, 9.0], 1e-19)],
                                   "point_id long, vec array<double>, weight double")
    assert {r.point_id: r.ball_weight for r in ball_weights(points, 1.0).collect()} == {1: 1e21, 2: 1e21, 3: 1e-19}
    assert densest_ball(points, 1.0).first()["point_id"] == 1
