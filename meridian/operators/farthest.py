"""Farthest-first picks of many parts at once, several in each pass over the points.

In a pass, every point gets its distance to the nearest pick of its part, and each task
hands on the few points of each part that are farthest. The next picks come from this
pool, as long as its farthest point is farther than all points outside it. The points
stay where they are, and tasks read them batch by batch, so a part may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.cover import Units

#: Farthest points of a part that all tasks together hand on in a pass.
POOL_ROWS = 20_000
BLOCK_VALUES = 1 << 15

Pick = tuple[int, list, float | None]      # id, vector, squared distance when picked


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``, added in the order of the components."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        apart = a[:, None, i] - b[None, :, i]
        total += apart * apart
    return total


def _parts(batch: pa.RecordBatch, dim: int, wanted: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of each wanted part: its number, where its rows are, and their vectors."""
    part = batch.column("part").to_numpy()
    x = batch.column("vec").flatten().to_numpy().reshape(-1, dim)
    for g in np.unique(part).tolist():
        if g in wanted:
            rows = np.flatnonzero(part == g)
            yield g, rows, x[rows]


def _farthest(ids: np.ndarray, best: np.ndarray, x: np.ndarray, outside: float, n: int) -> tuple:
    """The ``n`` farthest rows, and how far the farthest of all others is."""
    if len(ids) < n:
        return ids, best, x, outside
    order = np.lexsort((ids, -best))
    return ids[order[:n]], best[order[:n]], x[order[:n]], max(outside, best[order[n:]].max(initial=0.0))


def far_picks(points: DataFrame, firsts: dict[int, Pick], size: int, dim: int, pool_rows: int = POOL_ROWS) -> dict[int, list[Pick]]:
    """Up to ``size`` picks of each part, from its first pick on; the least ``point_id`` on ties.

    ``points``: part int, point_id, vec; persisted by the caller.
    """
    picks = {g: [first] for g, first in firsts.items()}
    share = -(-pool_rows // max(1, points.rdd.getNumPartitions()))
    live = set(picks) if size > 1 else set()
    while live:
        centers = {g: np.array([v for _, v, _ in picks[g]], dtype=float).reshape(-1, dim) for g in live}
        shared = points.sparkSession.sparkContext.broadcast(centers)

        def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pools: dict[int, tuple] = {}
            for batch in batches:
                ids = batch.column("point_id").to_numpy()
                for g, rows, x in _parts(batch, dim, shared.value):
                    c = shared.value[g]
                    step = max(1, BLOCK_VALUES // len(c))
                    best = np.concatenate([squares(c, x[at:at + step]).min(axis=0) for at in range(0, len(x), step)])
                    held = pools.get(g, (ids[:0], best[:0], x[:0], 0.0))
                    far, outside = slice(None), held[3]
                    if len(held[0]) == share:
                        # Only few rows can still enter a full pool.
                        near = best < held[1][-1]
                        far, outside = np.flatnonzero(~near), max(outside, best[near].max(initial=0.0))
                    both = [np.concatenate(p) for p in zip(held[:3], (ids[rows[far]], best[far], x[far]))]
                    pools[g] = _farthest(*both, outside, share)
            for g, (ids, best, x, outside) in pools.items():
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(ids), g, np.int32)), "point_id": pa.array(ids), "vec": pa.array(list(x), pa.list_(pa.float64())),
                    "best": pa.array(best), "outside": pa.array(np.full(len(ids), outside))})

        left = {g: size - len(picks[g]) for g in live}

        def chosen(pool: pd.DataFrame) -> pd.DataFrame:
            ids, best = pool["point_id"].to_numpy(), pool["best"].to_numpy(copy=True)
            x, outside = np.array(pool["vec"].tolist(), dtype=float).reshape(-1, dim), pool["outside"].max()
            g, new = int(pool["part"].iloc[0]), []
            while len(new) < left[g]:
                farthest = best.max()
                # The first choice is the farthest of all; later ones must beat the points outside the pool.
                if farthest <= 0 or (farthest <= outside and new):
                    break
                at = np.flatnonzero(best == farthest)
                at = at[ids[at].argmin()]
                new.append((g, len(new), ids[at], x[at], farthest))
                best = np.minimum(best, squares(x, x[at:at + 1])[:, 0])
            return pd.DataFrame(new, columns=["part", "place", "point_id", "vec", "d2"])

        found = (points.select("part", "point_id", "vec")
                 .mapInArrow(pooled, "part int, point_id long, vec array<double>, best double, outside double")
                 .groupBy("part").applyInPandas(chosen, "part int, place int, point_id long, vec array<double>, d2 double").collect())
        for r in sorted(found, key=lambda r: r["place"]):
            picks[r["part"]].append((r["point_id"], list(r["vec"]), r["d2"]))
        live = {r["part"] for r in found if len(picks[r["part"]]) < size}
        shared.unpersist()
    return picks


def pick_shares(points: DataFrame, picks: dict[int, list[Pick]], sizes: list[int], dim: int, units: Units) -> dict[tuple, tuple[float, float]]:
    """What each pick stands for when only the first picks of its part exist, for each number of them in ``sizes``.

    By part, size and rank: the weight of the points nearest to the pick (lowest
    rank on ties) and their largest squared distance. ``points``: part int, vec, weight.
    """
    centers = {g: np.array([v for _, v, _ in p], dtype=float).reshape(-1, dim) for g, p in picks.items()}
    shared = points.sparkSession.sparkContext.broadcast(centers)
    pieces = [f"s{i}" for i in range(units.pieces)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            weights = units.cut(batch.column("weight").to_numpy())
            for g, rows, x in _parts(batch, dim, shared.value):
                c = shared.value[g]
                step = max(1, BLOCK_VALUES // len(c))
                for at in range(0, len(x), step):
                    apart, w = squares(x[at:at + step], c), weights[rows[at:at + step]]
                    every, before = np.arange(len(apart)), 0
                    best, owner = np.full(len(apart), np.inf), np.zeros(len(apart), np.int64)
                    for size in sizes:
                        if before < min(size, len(c)):
                            near = apart[:, before:size].argmin(axis=1) + before
                            nearer = apart[every, near] < best
                            owner[nearer], best[nearer] = near[nearer], apart[every, near][nearer]
                            before = size
                        total, far = sums.setdefault((g, size), (np.zeros((len(c), units.pieces), np.int64), np.full(len(c), -1.0)))
                        for i in range(units.pieces):
                            total[:, i] += np.bincount(owner, w[:, i], len(c)).astype(np.int64)
                        np.maximum.at(far, owner, best)
        for (g, size), (total, far) in sums.items():
            some = np.flatnonzero(far >= 0)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(some), g, np.int32)), "size": pa.array(np.full(len(some), size, np.int32)),
                "rank": pa.array((some + 1).astype(np.int32)), "far": pa.array(far[some]),
                **{p: pa.array(total[some, i]) for i, p in enumerate(pieces)}})

    rows = (points.select("part", "vec", "weight")
            .mapInArrow(run, "part int, size int, rank int, far double, " + ", ".join(f"{p} long" for p in pieces))
            .groupBy("part", "size", "rank").agg(F.max("far").alias("far"), *[F.sum(p).alias(p) for p in pieces]).collect())
    return {(r["part"], r["size"], r["rank"]): (units.total([r[p] for p in pieces]), r["far"]) for r in rows}
