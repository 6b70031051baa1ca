"""Column expressions over point vectors.

Squared distances are summed left to right, one coordinate at a time, in
doubles, so every engine and every code path here (JVM expressions, NumPy
inside grouped tasks) rounds the same way. Radii are compared on the plain
distance ``sqrt(d2)``, never on ``d2`` against ``r * r``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension of each named weighted point set.
SET_DIMENSIONS = {"s2": 2, "s3": 3, "s8": 8, "s16": 16, "s64": 64}

# Centers used when no others are given: five pickup hot spot guesses.
DEFAULT_CENTERS = [(44.50, 11.30), (44.60, 11.40), (44.45, 11.55), (44.65, 11.25), (0.0, 0.0)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sq_dist_to(vec: str | Column, anchor: Sequence[float]) -> Column:
    """Squared distance of an array column to a fixed vector, unrolled."""
    v = _col(vec)
    terms = []
    for i, a in enumerate(anchor):
        diff = v[i] - F.lit(float(a))
        terms.append(diff * diff)
    return reduce(add, terms)


def sq_dist_cols(a: str | Column, b: str | Column, dim: int) -> Column:
    """Squared distance between two array columns of known dimension, unrolled."""
    va, vb = _col(a), _col(b)
    terms = []
    for i in range(dim):
        diff = va[i] - vb[i]
        terms.append(diff * diff)
    return reduce(add, terms)


def nearest_center(vec: str | Column, centers: Sequence[Sequence[float]],
                   block: int = 64) -> Column:
    """struct(d2, rank) of the nearest center, the smallest rank on ties.

    Ranks are 1-based positions in ``centers``. Structs compare field by
    field, so ``least`` over ``struct(d2, rank)`` gives the earliest center
    at the least squared distance. Centers are taken in blocks so very long
    lists stay within generated-code limits.
    """
    if not centers:
        raise ValueError("at least one center is required")
    blocks = []
    for start in range(0, len(centers), block):
        chunk = centers[start:start + block]
        cands = [F.struct(sq_dist_to(vec, c).alias("d2"), F.lit(start + j + 1).alias("rank"))
                 for j, c in enumerate(chunk)]
        blocks.append(cands[0] if len(cands) == 1 else F.least(*cands))
    return blocks[0] if len(blocks) == 1 else F.least(*blocks)


def is_finite(x: Column) -> Column:
    """True for a non-null, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(vec: str | Column) -> Column:
    """True when every element of the array is a finite double."""
    return F.forall(_col(vec), lambda x: is_finite(x))


def valid_weighted_point(set_name: str | Column = "set_name", vec: str | Column = "vec",
                         weight: str | Column = "weight") -> Column:
    """Validity of a weighted point: right dimension, finite vector, finite weight >= 0."""
    dims = F.create_map(*[x for name, d in SET_DIMENSIONS.items() for x in (F.lit(name), F.lit(d))])
    v, w = _col(vec), _col(weight)
    dim = F.element_at(dims, _col(set_name))
    return (v.isNotNull() & dim.isNotNull() & (F.size(v) == dim)
            & F.coalesce(all_finite(v), F.lit(False)) & is_finite(w) & (w >= 0))
