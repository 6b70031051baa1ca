"""Exact centroid clustering of integer vectors over blocks with zone maps.

Vectors are put in the order of a Hilbert curve through the dimensions in which
they differ most, and each run of neighbours along the curve becomes a block
that knows the smallest and largest value of every component and the sum of its
vectors. In every round these boxes rule out centroids: one that is farther than
another from every point of the box is nobody's nearest. A block with one
centroid left adds its stored sum, and its vectors aren't even read; the vectors
of other blocks are compared with the centroids that are left, all at once.

All values are integers, so results are exact and don't depend on the layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored

BLOCK_ROWS = 256
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
#: Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every row of ``cells`` (integers below ``2**bits``) on a Hilbert curve.

    Level by level from the coarsest: the curve's orientation within the
    current cell says which bits to flip and which dimension to exchange with
    the first one; the Gray code of the resulting bits gives the place.
    """
    x = cells.T.astype(np.int64)
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            flip = (x[d] >> level) & 1 == 1
            exchanged = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, exchanged)
            x[d] ^= exchanged
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            place = place << 1 | ((x[d] ^ turned) >> level) & 1
    return place


def integer_vectors(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vec``, each component ``x`` as ``floor(scale * x)``.

    Only vectors with exactly ``dimensions`` components, none null or
    non-finite, are kept. A component beyond ``LARGEST`` after scaling raises an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = rows.where((F.size("embedding") == dimensions) & F.coalesce(finite, F.lit(False)))

    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, value).otherwise(
            F.raise_error(F.lit(f"a component exceeds {LARGEST} after scaling"))).cast("int")

    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("vec"))


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *vectors]).astype(np.int64).reshape(-1, dimensions)


def _on_curve(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add ``place``, the vector's place on the curve."""
    spread = vectors.agg(*[f(F.col("vec")[i]) for f in (F.avg, F.stddev_pop) for i in range(dimensions)]).first()
    mean, deviation = np.array([x or 0.0 for x in spread]).reshape(2, -1)
    widest = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    low, width = (mean - 3 * deviation)[widest], np.maximum(6 * deviation[widest], 1)

    def place(vecs: pd.Series) -> pd.Series:
        cells = (_matrix(vecs, dimensions)[:, widest] - low) / width * (1 << CURVE_BITS)
        return pd.Series(hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS))

    return vectors.withColumn("place", F.pandas_udf(place, "long")("vec"))


BLOCK = ("rows binary, vectors binary, n long, low array<long>, high array<long>, total array<long>")


def _blocks(dimensions: int):
    """Blocks of neighbouring vectors; ``rows`` and ``vectors`` are packed."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, row = _matrix(pdf["vec"], dimensions), pdf["row"].to_numpy(np.int64)
            found = []
            for at in range(0, len(x), BLOCK_ROWS):
                block = x[at:at + BLOCK_ROWS]
                found.append((row[at:at + BLOCK_ROWS].tobytes(), block.astype(np.int32).tobytes(), len(block),
                              block.min(axis=0), block.max(axis=0), block.sum(axis=0)))
            yield pd.DataFrame(found, columns=["rows", "vectors", "n", "low", "high", "total"])
    return run


def candidates(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box.

    The difference of the squared distances to two centroids is linear, so its
    largest value over the box lies at a corner and is exact. Each centroid is
    held against the one nearest to the middle of the box.
    """
    best = int(np.argmin(((2 * centroids - low - high) ** 2).sum(axis=1)))
    slope = 2 * (centroids - centroids[best])
    # Largest value of |x - best|^2 - |x - c|^2 over the box; below 0, c is nowhere as near.
    gain = (np.maximum(slope * low, slope * high).sum(axis=1)
            + (centroids[best] ** 2).sum() - (centroids ** 2).sum(axis=1))
    number = np.arange(len(centroids))
    return np.flatnonzero((gain > 0) | ((gain == 0) & (number < best)) | (number == best))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (ties: the first) and the squared distance."""
    distance = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids])
    return distance.argmin(axis=0), distance.min(axis=0)


def _unpacked(data: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).astype(np.int64).reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    """Count and component sums of the vectors nearest to each centroid."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for pdf in batches:
            for data, n, low, high, total in zip(*(pdf[c] for c in ("vectors", "n", "low", "high", "total"))):
                left = candidates(centroids, low, high)
                if len(left) == 1:
                    counts[left[0]] += n
                    sums[left[0]] += total
                    continue
                x = _unpacked(data, dimensions)
                chosen = left[nearest(x, centroids[left])[0]]
                for c in np.unique(chosen):
                    counts[c] += np.count_nonzero(chosen == c)
                    sums[c] += x[chosen == c].sum(axis=0)
        yield pd.DataFrame({"cluster": np.repeat(np.arange(k), dimensions), "component": np.tile(np.arange(dimensions), k),
                            "n": np.repeat(counts, dimensions), "total": sums.ravel()})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rows, data, low, high in zip(*(pdf[c] for c in ("rows", "vectors", "low", "high"))):
                left = candidates(centroids, low, high)
                chosen, distance = nearest(_unpacked(data, centroids.shape[1]), centroids[left])
                yield pd.DataFrame({"row": np.frombuffer(rows, np.int64), "cluster": left[chosen], "distance": distance})
    return run


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact rounded-down means of their vectors; empty ones stay."""
    parts = blocks.drop("rows").mapInPandas(_sums(centroids), "cluster int, component int, n long, total long")
    moved = centroids.copy()
    # One row for each component of each centroid.
    for r in (parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
              .where("n > 0").collect()):
        moved[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``rows`` (``vec_id``, ``embedding``) around at most ``clusters`` centroids.

    The first centroids are the vectors with the smallest hashes of ``seed``
    and id (null ids last, then by id and components). One row per vector,
    repeated rows included: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distance summed over the cluster and over
    all) and ``centroid_sha256``. Vectors of other sizes or with null or
    non-finite components are left out; other columns are ignored. With fewer
    vectors than ``clusters`` each is a first centroid; no vectors, no rows.
    """
    spark = rows.sparkSession
    # Numbered once and stored, so that ids needn't be unique or known.
    vectors = stored(integer_vectors(rows, dimensions, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vec_id", "vec").limit(clusters).select("vec").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = np.array([r["vec"] for r in first], np.int64)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The row number parts crowds of equal vectors.
    ordered = (_on_curve(vectors, dimensions).repartitionByRange(parts, "place", "row")
               .sortWithinPartitions("place", "row").select("row", "vec"))
    blocks = stored(ordered.mapInPandas(_blocks(dimensions), BLOCK), "blocks")
    for _ in range(rounds):
        moved = _moved(blocks, centroids)
        if (moved == centroids).all():
            break                    # further rounds would change nothing
        centroids = moved

    found = stored(blocks.select("rows", "vectors", "low", "high").mapInPandas(
        _assigned(centroids), "row long, cluster int, distance long"), "assigned")
    inertia = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(totals), "cluster").join(vectors.select("row", "vec_id"), "row")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
