"""Nearest other point of every point, exact and without comparing all pairs.

Points are dealt into cells around pivots. A point first meets its own cell,
and then only the cells that can hold a nearer one by the triangle inequality.
Points at one position are settled by their ids alone, so a cell holds each position once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.cover import SLACK, distances
from meridian.session import checkpoint_root

#: Positions of a cell, on average.
CELL_POINTS = 1000
BLOCK_VALUES = 1 << 18

FOUND = "point_id long, nn_id long, nn_dist double"


def _vectors(table: pa.Table, dim: int) -> np.ndarray:
    return np.concatenate([np.empty(0), *(c.flatten().to_numpy() for c in table["vec"].chunks)]).reshape(-1, dim)


def _blocks(n: int, width: int) -> Iterator[slice]:
    step = max(1, BLOCK_VALUES // max(1, width))
    return (slice(at, min(n, at + step)) for at in range(0, n, step))


def _nearest(a: np.ndarray, b: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest row of ``b`` for every row of ``a``, and its distance; ``own``: a row that doesn't count.

    Products of matrices give rough distances; those that may be least are computed exactly.
    """
    middle = b.mean(axis=0)
    from_a, from_b = a - middle, b - middle
    size_a, size_b = (from_a ** 2).sum(axis=1), (from_b ** 2).sum(axis=1)
    rough = from_a @ (-2 * from_b.T)
    rough += size_b
    if own is not None:
        rough[np.arange(len(a)), own] = np.inf
    # Not above, so that sizes beyond the range of doubles keep every row.
    near = ~(rough > (rough.min(axis=1) + 1e-10 * (size_a + size_b.max()))[:, None])
    row, at = np.divmod(np.flatnonzero(near), len(b))
    total = np.zeros(len(row))
    for i in range(a.shape[1]):
        total += (a[row, i] - b[at, i]) ** 2
    apart = np.sqrt(total)
    if own is not None:
        apart[at == own[row]] = np.inf
    order = np.lexsort((at, apart, row))
    first = order[np.searchsorted(row, np.arange(len(a)))]
    return at[first], apart[first]


def _celled(sites: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every position with its nearest pivot as ``cell``, and how far ``apart`` they are."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rows in _blocks(len(pdf), len(pivots)):
                block = pdf.iloc[rows]
                apart = distances(np.array(block["vec"].tolist(), dtype=float), pivots)
                yield block.assign(cell=apart.argmin(axis=1), apart=apart.min(axis=1))
    return sites.mapInPandas(run, "vec array<double>, point_id long, n long, cell int, apart double")


def nearest_neighbours(points: DataFrame, d: int) -> DataFrame:
    """Nearest other point and its distance for every point of ``d`` dimensions (see ``distance.nearest_neighbor_distance``)."""
    checkpoint_root(points.sparkSession)
    pts = points.select("point_id", "vec")
    sites = pts.groupBy("vec").agg(F.min("point_id").alias("point_id"), F.count("*").alias("n")).checkpoint()
    # One pivot for each CELL_POINTS positions.
    chosen = sites.orderBy(F.xxhash64("point_id"), "point_id").limit(-(-sites.count() // CELL_POINTS)).select("vec").collect()
    pivots = np.array([r["vec"] for r in chosen], dtype=float).reshape(-1, d)
    celled = _celled(sites, pivots).checkpoint()
    radius = np.full(len(pivots), -np.inf)
    for r in celled.groupBy("cell").agg(F.max("apart").alias("radius")).collect():
        radius[r["cell"]] = r["radius"]

    def own_cell(cell: pa.Table) -> pa.Table:
        """The nearest position of the same cell, and the other ``cells`` that can hold a nearer one."""
        cell = cell.sort_by("point_id")
        ids, x, alone = cell["point_id"].to_numpy(), _vectors(cell, d), np.flatnonzero(cell["n"].to_numpy() == 1)
        near, best, reach, cells = np.zeros(len(alone), np.int64), np.zeros(len(alone)), np.zeros(len(alone)), []
        for rows in _blocks(len(alone), max(len(x), len(pivots))):
            own = alone[rows]
            at, best[rows] = _nearest(x[own], x, own)
            near[rows], to_pivots = ids[at], distances(x[own], pivots)
            # Pivots are points too.
            reach[rows] = np.minimum(best[rows], np.where(to_pivots > 0, to_pivots, np.inf).min(axis=1))
            within = to_pivots - radius <= reach[rows, None] + (to_pivots + np.abs(radius)) * (SLACK - 1)
            within[:, cell["cell"][0].as_py()] = False
            cells += [np.flatnonzero(w).astype(np.int32) for w in within]
        return pa.table({"point_id": ids[alone], "vec": pa.array(list(x[alone]), pa.list_(pa.float64())), "nn_id": near, "nn_dist": best,
                         "reach": reach, "cells": pa.array(cells, pa.list_(pa.int32()))})

    def other_cell(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("point_id")
        ids, x, who, reach = cell["point_id"].to_numpy(), _vectors(cell, d), visitors["point_id"].to_numpy(), visitors["reach"].to_numpy()
        from_x, found = _vectors(visitors, d), [(who[:0], ids[:0], reach[:0])]
        for rows in _blocks(len(who) if len(x) else 0, len(x)):
            at, best = _nearest(from_x[rows], x)
            nearer = best <= reach[rows]
            found.append((who[rows][nearer], ids[at[nearer]], best[nearer]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["point_id", "nn_id", "nn_dist"])

    looked = celled.groupBy("cell").applyInArrow(own_cell, FOUND.replace("nn_id", "vec array<double>, nn_id") + ", reach double, cells array<int>").checkpoint()
    visits = looked.select("point_id", "vec", "reach", F.explode("cells").alias("cell"))
    others = visits.groupBy("cell").cogroup(celled.select("cell", "point_id", "vec").groupBy("cell")).applyInArrow(other_cell, FOUND)
    nearest = (looked.select("point_id", "nn_id", "nn_dist").union(others).groupBy("point_id")
               .agg(F.min(F.struct("nn_dist", "nn_id")).alias("m")))
    far = F.col("m.nn_dist") == float("inf")
    single = nearest.select("point_id", F.when(~far, F.col("m.nn_id")).alias("nn_id"), F.when(~far, F.col("m.nn_dist")).alias("nn_dist"))

    shared = sites.where("n > 1").select("vec", F.col("point_id").alias("first"))
    later = pts.join(shared, "vec").where("point_id <> first").select("point_id", "first")
    second = later.groupBy(F.col("first").alias("point_id")).agg(F.min("point_id").alias("nn_id"))
    return single.union(later.union(second).select("point_id", F.col("first").alias("nn_id"), F.lit(0.0).alias("nn_dist")))
