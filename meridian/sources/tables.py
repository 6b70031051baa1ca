"""Typed readers for the tables the jobs consume.

Each reader declares its schema, so a scan never infers types, and selects
only the columns named there; Catalyst prunes further and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("region", T.StringType()),
])

PICKUPS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("base", T.StringType()),
])

WEIGHTED_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_lines": LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "pickups": PICKUPS_SCHEMA,
    "weighted_points": WEIGHTED_POINTS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def read_countries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "countries")


def read_pickups(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pickups")


def read_weighted_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weighted_points")


def read_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def with_customer_key(df: DataFrame) -> DataFrame:
    """Null customers become '' so a null and an empty id are one customer."""
    return df.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit("")))
