"""Greedy covers of weighted points by heavy balls, at several radii at once.

Every pick takes the site (a distinct position) whose ball holds the most
uncovered weight. One pass over the points adds up the balls of a bounded list of sites,
which travels to the tasks; the points stay where they are.

Space is halved into cells, and every task reads whole cells, so its points lie close
together in blocks. Most balls hold a block whole or not at all, and most blocks of
sites agree on that; only blocks at the edge of a ball are compared point by point.

If there are more sites than fit the list, the cells say which ones matter. The boxes
around two cells tell whether the balls of one hold the other whole, in part or not at
all, which bounds the balls of every cell. Cells are listed, highest bound first, until
the heaviest ball found outweighs the bounds of all others.

Weights are added as whole numbers in pieces of ``PIECE_BITS`` bits, so sums are
exact for any range of weights, and rounded once before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sites whose balls are added up in one pass.
LISTED_SITES = 131_072
#: Most cells; the driver knows each by its box.
PIVOTS = 4096
CELL_SAMPLE = 16          # points for each cell that tell where to halve
BLOCK_POINTS = 128
BLOCK_PAIRS = 1 << 14      # distances that fit a core's cache
PIECE_BITS = 26           # sums of 2**27 pieces are exact in doubles
SLACK = 1 + 1e-9          # rounding of distances and bounds


@dataclass
class Cover:
    center_ids: list
    center_vecs: list
    uncovered_weight: float


@dataclass
class Units:
    """How weights are cut into pieces: whole multiples of ``2**lowest``, ``pieces`` for each."""

    lowest: int
    pieces: int

    def cut(self, weights: np.ndarray) -> np.ndarray:
        fraction, power = np.frexp(weights)
        whole = np.ldexp(fraction, 53).astype(np.int64)
        full = (1 << PIECE_BITS) - 1
        out = np.zeros((len(weights), self.pieces))
        for i in range(self.pieces):
            right = PIECE_BITS * i - (power.astype(np.int64) - 53 - self.lowest)
            left = np.clip(-right, 0, PIECE_BITS)
            out[:, i] = np.where(right >= 0, whole >> np.clip(right, 0, 62) & full, (whole & (full >> left)) << left)
        return out

    def total(self, sums) -> float:
        units = sum(int(s) << PIECE_BITS * i for i, s in enumerate(sums))
        return units / (1 << -self.lowest) if self.lowest < 0 else float(units << self.lowest)


def units_of(points: DataFrame) -> Units:
    powers = F.floor(F.log2(F.when(F.col("weight") > 0, F.col("weight"))))
    low, high = points.agg(F.min(powers), F.max(powers)).first()
    low, high = (low or 0) - 54, (high or 0) + 2
    return Units(low, -(-(high - low) // PIECE_BITS))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``, squares added in the order of the components."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, None, i] - b[None, :, i]) ** 2
    return np.sqrt(total)


def _square_limit(ball: float) -> float:
    """The greatest square whose root is at most ``ball``."""
    limit = ball * ball
    while np.sqrt(limit) > ball:
        limit = np.nextafter(limit, 0)
    while limit < np.inf and np.sqrt(np.nextafter(limit, np.inf)) <= ball:
        limit = np.nextafter(limit, np.inf)
    return limit


def ball_weights(sites: np.ndarray, x: np.ndarray, w: np.ndarray, ball: float) -> np.ndarray:
    """The summed rows of ``w`` whose points ``x`` lie within ``ball`` of each site, as ``distances`` would tell."""
    limit, out, columns = _square_limit(ball), np.empty((len(sites), w.shape[1])), np.ascontiguousarray(x.T)
    step = max(1, BLOCK_PAIRS // len(x))
    apart, total = np.empty((step, len(x))), np.empty((step, len(x)))
    for at in range(0, len(sites), step):
        some = sites[at:at + step]
        a, t = apart[:len(some)], total[:len(some)]
        t[:] = 0
        for i, column in enumerate(columns):
            np.subtract(some[:, i, None], column, out=a)
            np.multiply(a, a, out=a)
            np.add(t, a, out=t)
        np.less_equal(t, limit, out=a)
        out[at:at + step] = a @ w
    return out


def _matrix(vectors, dim: int) -> np.ndarray:
    return np.array(list(vectors), dtype=float).reshape(-1, dim)


def _open(x: np.ndarray, picks: list, reach: float, dim: int) -> np.ndarray:
    """Which points no pick covers yet."""
    return ~(distances(x, _matrix(picks, dim)) <= reach).any(axis=1) if picks else np.ones(len(x), bool)


def _near_blocks(x: np.ndarray) -> list[np.ndarray]:
    """The rows of ``x`` in blocks of at most ``BLOCK_POINTS`` that lie close together, halved along their widest side."""
    blocks, waiting = [], [np.arange(len(x))] if len(x) else []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= BLOCK_POINTS:
            blocks.append(rows)
            continue
        own, half = x[rows], len(rows) // 2
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return blocks


Boxes = tuple[np.ndarray, np.ndarray]      # lower and upper corners


def _boxes(x: np.ndarray, blocks: list[np.ndarray]) -> Boxes:
    return (np.array([x[b].min(axis=0) for b in blocks]).reshape(-1, x.shape[1]),
            np.array([x[b].max(axis=0) for b in blocks]).reshape(-1, x.shape[1]))


def held_boxes(a: Boxes, b: Boxes, balls: dict[int, float]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each radius: which boxes ``b`` all balls around points of a box ``a`` hold whole, and which they may hold in part."""
    near, far = np.zeros((len(a[0]), len(b[0]))), np.zeros((len(a[0]), len(b[0])))
    for i in range(a[0].shape[1]):
        up, down = b[1][None, :, i] - a[0][:, None, i], a[1][:, None, i] - b[0][None, :, i]
        near += np.maximum(-np.minimum(up, down), 0) ** 2
        far += np.maximum(up, down) ** 2
    near, far = np.sqrt(near), np.sqrt(far)
    whole = {j: far * SLACK <= ball for j, ball in balls.items()}
    return {j: (whole[j], ~whole[j] & (near <= ball * SLACK)) for j, ball in balls.items()}


def in_cells(points: DataFrame) -> DataFrame:
    """``point_id``, ``vec``, ``weight`` and the ``cell`` of every point; tasks hold whole cells, one after the other.

    Each cut halves a bounded sample of the points along its widest side.
    """
    sample = points.select("point_id", "vec").orderBy(F.xxhash64("point_id"), "point_id").limit(CELL_SAMPLE * PIVOTS).toPandas()
    dim = len(sample["vec"].iloc[0]) if len(sample) else 1
    x = _matrix(sample["vec"], dim)
    levels = max(1, min(PIVOTS, len(x) // CELL_SAMPLE)).bit_length() - 1
    sides, cuts = np.zeros(2 ** levels, np.int64), np.zeros(2 ** levels)
    held = {1: np.arange(len(x))}
    for node in range(1, 2 ** levels):
        rows = held.pop(node)
        if len(rows):
            sides[node] = np.ptp(x[rows], axis=0).argmax()
            cuts[node] = np.median(x[rows, sides[node]])
        above = x[rows, sides[node]] > cuts[node]
        held[2 * node], held[2 * node + 1] = rows[~above], rows[above]

    def celled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            own, node = _matrix(pdf["vec"], dim), np.ones(len(pdf), np.int64)
            for _ in range(levels):
                node = 2 * node + (own[np.arange(len(own)), sides[node]] > cuts[node])
            yield pdf.assign(cell=node - 2 ** levels)

    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (points.select("point_id", "vec", "weight")
            .mapInPandas(celled, "point_id long, vec array<double>, weight double, cell int")
            .repartition(parts, "cell").sortWithinPartitions("cell"))


class GreedyCovers:
    """The covers of one table of points, each at a radius of its own, grown pick by pick together."""

    def __init__(self, points: DataFrame, radii: list[float], alpha: float, dim: int, units: Units):
        self.points, self.dim, self.units = points, dim, units
        self.balls = [(1 + 2 * alpha) * r for r in radii]
        self.reaches = [(3 + 4 * alpha) * r for r in radii]
        self.picks: list[list[tuple[int, list]]] = [[] for _ in radii]
        self.kept: dict[int, np.ndarray] = {}
        first = self._listed(points, LISTED_SITES + 1)
        self.all_sites = first if len(first[0]) <= LISTED_SITES else None
        self.cells = None if self.all_sites else self._cells()

    def _listed(self, points: DataFrame, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors of the sites of some points, by id."""
        sites = points.groupBy("vec").agg(F.min("point_id").alias("point_id"))
        rows = (sites if most is None else sites.limit(most)).toPandas().sort_values("point_id")
        return rows["point_id"].to_numpy(np.int64), _matrix(rows["vec"], self.dim)

    def _cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, Boxes]:
        """Number, least id and size of each cell, and the boxes."""
        sides = [f(F.col("vec")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(self.dim)]
        rows = self.points.groupBy("cell").agg(F.min("point_id").alias("least"), F.count("*").alias("n"), *sides).toPandas()
        low, high = (rows[[f"{name}{i}" for i in range(self.dim)]].to_numpy(float) for name in ("low", "high"))
        return rows["cell"].to_numpy(), rows["least"].to_numpy(np.int64), rows["n"].to_numpy(), (low, high)

    def _vectors(self) -> list[list]:
        return [[v for _, v in p] for p in self.picks]

    def _summed(self, run, key: str, size: int, live: list[int]) -> dict[int, np.ndarray]:
        """The pieces that ``run`` gives for ``cover`` and ``key``, summed over all tasks."""
        pieces = [f"s{i}" for i in range(self.units.pieces)]
        rows = (self.points.select("vec", "weight", "cell")
                .mapInPandas(run, f"cover int, {key} int, " + ", ".join(f"{p} long" for p in pieces))
                .groupBy("cover", key).agg(*[F.sum(p).alias(p) for p in pieces]).toPandas())
        out = {j: np.zeros((size, self.units.pieces), np.int64) for j in live}
        for j, own in rows.groupby("cover"):
            out[j][own[key]] = own[pieces].to_numpy()
        return out

    def ball_pieces(self, sites: np.ndarray, live: list[int], lost: bool = False) -> dict[int, np.ndarray]:
        """For each live cover, the uncovered weight in the ball of every site and, last, in all; in pieces.

        With ``lost``, the weight that the cover's last pick has covered instead.
        """
        dim, units, reaches, picks = self.dim, self.units, self.reaches, self._vectors()
        balls = {j: self.balls[j] for j in live}
        blocks = _near_blocks(sites)
        order = np.concatenate([np.empty(0, np.int64), *blocks])
        sizes = np.array([len(b) for b in blocks], np.int64)
        shared = self.points.sparkSession.sparkContext.broadcast((sites[order], sizes, _boxes(sites, blocks)))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            near_sites, sizes, boxes = shared.value
            sums = {j: np.zeros((len(near_sites) + 1, units.pieces), np.int64) for j in live}
            by_block = {j: np.zeros((len(sizes), units.pieces), np.int64) for j in live}
            for pdf in batches:
                every, pieces = _matrix(pdf["vec"], dim), units.cut(pdf["weight"].to_numpy(float))
                counted = {}
                for j in live:
                    counted[j] = _open(every, picks[j][:-1] if lost else picks[j], reaches[j], dim)
                    if lost:
                        counted[j] &= ~_open(every, picks[j][-1:], reaches[j], dim)
                for block in _near_blocks(every):
                    some = {j: block[counted[j][block]] for j in live}
                    some = {j: rows for j, rows in some.items() if len(rows)}
                    if not some:
                        continue
                    box = _boxes(every, [block])
                    for j, (whole, edge) in held_boxes(boxes, box, {j: balls[j] for j in some}).items():
                        x, w = every[some[j]], pieces[some[j]]
                        total = w.sum(axis=0).astype(np.int64)
                        by_block[j][whole[:, 0]] += total
                        sums[j][-1] += total
                        at = np.flatnonzero(np.repeat(edge[:, 0], sizes))
                        if len(at):
                            own = near_sites[at]
                            whole, edge = held_boxes((own, own), box, {j: balls[j]})[j]
                            sums[j][at[whole[:, 0]]] += total
                            at, own = at[edge[:, 0]], own[edge[:, 0]]
                            sums[j][at] += ball_weights(own, x, w, balls[j]).astype(np.int64)
            for j, s in sums.items():
                s[:-1] += np.repeat(by_block[j], sizes, axis=0)
                some = np.flatnonzero(s.any(axis=1))
                yield pd.DataFrame({"cover": j, "site": some, **{f"s{i}": s[some, i] for i in range(units.pieces)}})

        found = self._summed(run, "site", len(sites) + 1, live)
        back = np.append(np.argsort(order), len(sites))
        return {j: p[back] for j, p in found.items()}

    def _totals(self, pieces: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(pieces, axis=0, return_inverse=True)
        return np.array([self.units.total(s) for s in distinct], float)[at.ravel()]

    def ball_sums(self, sites: np.ndarray, live: list[int]) -> dict[int, tuple[np.ndarray, float]]:
        """For each live cover, the uncovered weight in the ball of every site, and in all."""
        totals = {j: self._totals(p) for j, p in self.ball_pieces(sites, live).items()}
        return {j: (t[:-1], float(t[-1])) for j, t in totals.items()}

    def _kept_sums(self, live: list[int]) -> dict[int, tuple[np.ndarray, float]]:
        """The same for the list of all sites: only what the last picks covered is taken off."""
        vectors = self.all_sites[1]
        if not self.kept:
            self.kept = self.ball_pieces(vectors, live)
        else:
            for j, lost in self.ball_pieces(vectors, live, lost=True).items():
                self.kept[j] -= lost
        totals = {j: self._totals(self.kept[j]) for j in live}
        return {j: (t[:-1], float(t[-1])) for j, t in totals.items()}

    def _bounds(self, live: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each live cover, the least and the most weight in the balls of each cell."""
        dim, units, reaches, picks = self.dim, self.units, self.reaches, self._vectors()
        numbers, _, _, boxes = self.cells

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                x, pieces = _matrix(pdf["vec"], dim), units.cut(pdf["weight"].to_numpy(float))
                cells, at = np.unique(pdf["cell"], return_inverse=True)
                for j in live:
                    left = pieces * _open(x, picks[j], reaches[j], dim)[:, None]
                    yield pd.DataFrame({"cover": j, "cell": cells, **{
                        f"s{i}": np.bincount(at, left[:, i], len(cells)).astype(np.int64) for i in range(units.pieces)}})

        weights = {j: p[numbers] for j, p in self._summed(run, "cell", int(numbers.max()) + 1, live).items()}
        least, most = ({j: np.zeros_like(weights[j]) for j in live} for _ in range(2))
        for at in range(0, len(numbers), BLOCK_POINTS):
            some = slice(at, at + BLOCK_POINTS)
            for j, (whole, edge) in held_boxes((boxes[0][some], boxes[1][some]), boxes, {j: self.balls[j] for j in live}).items():
                least[j][some] = whole.astype(np.int64) @ weights[j]
                most[j][some] = least[j][some] + edge.astype(np.int64) @ weights[j]
        return {j: (self._totals(least[j]), self._totals(most[j])) for j in live}

    def _heaviest(self, live: list[int]) -> dict[int, tuple[float, int, list, float]]:
        """For each live cover, the weight, id and vector of the heaviest ball (least id on ties), and all uncovered weight."""
        best: dict[int, tuple] = {}

        def added(ids: np.ndarray, vectors: np.ndarray, found_sums: dict[int, tuple[np.ndarray, float]]) -> None:
            for j, (sums, left) in found_sums.items():
                at = int(np.lexsort((ids, -sums))[0])
                found = (float(sums[at]), int(ids[at]), vectors[at].tolist(), left)
                if j not in best or (-found[0], found[1]) < (-best[j][0], best[j][1]):
                    best[j] = found

        if self.all_sites is not None:
            added(*self.all_sites, self._kept_sums(live))
            return best
        numbers, first_ids, sizes, _ = self.cells
        bounds = self._bounds(live)
        floor = {j: least.max() for j, (least, _) in bounds.items()}
        tried, room = np.zeros(len(numbers), bool), max(1, LISTED_SITES // 16)
        while True:
            wanted = np.zeros(len(numbers), bool)
            for j, (_, most) in bounds.items():
                # A cell with an equal bound matters only if it has a lesser id.
                open_cells = ~tried & (most >= floor[j])
                if j in best:
                    open_cells &= (most > best[j][0]) | ((most == best[j][0]) & (first_ids < best[j][1]))
                order = np.flatnonzero(open_cells)
                order = order[np.lexsort((first_ids[order], -most[order]))]
                wanted[order[:max(1, int(np.searchsorted(np.cumsum(sizes[order]), room // len(live))))]] = True
            if not wanted.any():
                return best
            ids, vectors = self._listed(self.points.where(F.col("cell").isin(numbers[wanted].tolist())))
            added(ids, vectors, self.ball_sums(vectors, live))
            tried, room = tried | wanted, LISTED_SITES

    def grow(self, k: int) -> list[Cover]:
        """Pick until every cover has ``k`` centers or nothing is left to cover."""
        live, left = list(range(len(self.balls))), {}
        for _ in range(k):
            found = self._heaviest(live) if live else {}
            for j, (weight, point, vector, uncovered) in found.items():
                left[j] = uncovered
                if weight > 0:
                    self.picks[j].append((point, vector))
            live = [j for j in live if j in found and found[j][0] > 0]
        if live:
            left |= {j: rest for j, (_, rest) in self.ball_sums(np.empty((0, self.dim)), live).items()}
        return [Cover([i for i, _ in p], [v for _, v in p], left.get(j, 0.0)) for j, p in enumerate(self.picks)]


def greedy_covers(points: DataFrame, k: int, radii: list[float], alpha: float, dim: int, units: Units | None = None) -> list[Cover]:
    """Greedy covers of ``points`` (point_id, vec, weight; best persisted by ``in_cells``), one for each radius.

    While fewer than ``k`` centers are picked and some weight is uncovered, the
    point with the most uncovered weight within ``(1 + 2 alpha) r`` becomes a
    center, the least ``point_id`` on ties, and covers all within ``(3 + 4 alpha) r``.
    """
    celled = points if "cell" in points.columns else in_cells(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return GreedyCovers(celled, radii, alpha, dim, units or units_of(celled)).grow(k)
    finally:
        if celled is not points:
            celled.unpersist()
