"""Point sources: pickups, weighted point sets and raw point files.

Every source yields the same shape, ``point_id bigint, vec array<double>,
weight double``, ordered by ``point_id`` wherever order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.parsing import point_fields, point_line_valid, point_vector
from meridian.functions.ranking import global_rank
from meridian.functions.vectors import SET_DIMENSIONS, is_finite, valid_weighted_point


def pickup_points(pickups: DataFrame, extra: dict | None = None) -> DataFrame:
    """Pickups with finite lat and lon as points ``[lat, lon]`` of weight 1.

    Rows repeating a point_id are re-sent copies of one point, so one row
    per point_id is kept; the copies are equal, so any of them will do.
    ``extra`` adds aggregate columns computed in the same aggregation.
    """
    ok = pickups.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    more = [c.alias(name) for name, c in (extra or {}).items()]
    one = ok.groupBy("point_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"), *more)
    return one.select("point_id", F.array("lat", "lon").alias("vec"), F.lit(1.0).alias("weight"),
                      *[F.col(name) for name in (extra or {})])


def weighted_set(points: DataFrame, set_name: str) -> DataFrame:
    """The valid rows of one weighted point set."""
    if set_name not in SET_DIMENSIONS:
        raise ValueError(f"unknown point set {set_name!r}")
    return (points.where(F.col("set_name") == F.lit(set_name))
            .where(valid_weighted_point())
            .select("point_id", "vec", "weight"))


def assign_parts(points: DataFrame, parts: int) -> DataFrame:
    """Add ``part = point_id mod L``, a function of the id alone.

    The caller decides whether to persist; later passes group on ``part``.
    """
    if parts < 1:
        raise ValueError("L must be >= 1")
    return points.withColumn("part", F.pmod(F.col("point_id"), F.lit(parts)).cast("int"))


def parse_point_lines(lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Classify raw point lines; adds ``set_name``, ``valid`` and ``vec``.

    A file's set is the folder after ``points/``. Fields are trimmed of
    spaces; a line is a point when it has the set's dimension and every
    field is a finite decimal number.
    """
    dims = dims or {k: v for k, v in SET_DIMENSIONS.items()}
    dim_map = F.create_map(*[x for k, v in dims.items() for x in (F.lit(k), F.lit(v))])
    set_name = F.regexp_extract("file_name", r"^points/([^/]+)/", 1)
    fields = point_fields("line")
    dim = F.element_at(dim_map, set_name)
    valid = F.coalesce(dim.isNotNull() & point_line_valid(fields, dim), F.lit(False))
    return (lines.withColumn("set_name", set_name)
            .withColumn("_fields", fields)
            .withColumn("valid", valid)
            .withColumn("vec", F.when(F.col("valid"), point_vector(F.col("_fields"))))
            .drop("_fields"))


def number_points(parsed: DataFrame) -> DataFrame:
    """Number the valid lines of each set 0, 1, ... in (file_name, line_no) order."""
    valid = parsed.where("valid")
    ranked = global_rank(valid, [F.col("set_name").asc(), F.col("file_name").asc(), F.col("line_no").asc()],
                         rank_col="_r")
    first = ranked.groupBy("set_name").agg(F.min("_r").alias("_first"))
    return (ranked.join(F.broadcast(first), "set_name")
            .withColumn("id", (F.col("_r") - F.col("_first")).cast("long"))
            .drop("_r", "_first"))


def scan_points(lines: DataFrame, set_name: str, dim: int | None = None) -> DataFrame:
    """Points of one set read from raw lines: ``id, vec, weight 1.0``.

    ids are 0, 1, ... over the valid lines in (file_name, line_no) order.
    """
    d = dim if dim is not None else SET_DIMENSIONS[set_name]
    mine = lines.where(F.col("file_name").startswith(f"points/{set_name}/"))
    parsed = parse_point_lines(mine, {set_name: d})
    ranked = global_rank(parsed.where("valid"), [F.col("file_name").asc(), F.col("line_no").asc()],
                         rank_col="_r")
    return ranked.select((F.col("_r") - 1).cast("long").alias("id"), "vec", F.lit(1.0).alias("weight"))


def scan_points_with_rejects(lines: DataFrame, set_name: str, dim: int | None = None):
    """Parsed points of one set and the count of its rejected lines."""
    d = dim if dim is not None else SET_DIMENSIONS[set_name]
    mine = lines.where(F.col("file_name").startswith(f"points/{set_name}/"))
    parsed = parse_point_lines(mine, {set_name: d})
    ranked = global_rank(parsed.where("valid"), [F.col("file_name").asc(), F.col("line_no").asc()],
                         rank_col="_r")
    points = ranked.select((F.col("_r") - 1).cast("long").alias("point_id"), "vec", F.lit(1.0).alias("weight"))
    rejected = parsed.where(~F.col("valid"))
    return points, rejected
