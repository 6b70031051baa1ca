"""Streaming jobs: a run, a stop, new files and a restart equal one batch run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from meridian.operators import retail as R
from meridian.sources.tables import PICKUPS_SCHEMA, PURCHASES_SCHEMA
from meridian.streaming.points import streaming_label_points
from meridian.streaming.popularity import (streaming_distinct_purchases, streaming_popularity,
                                           streaming_windowed_popularity)
from meridian.operators.distance import assign_nearest

from .helpers import assert_same_rows, spark_rows


def sales_rows():
    # Made-up sales rows: late arrivals, null and empty customers, a padded
    # lower-case country, non-positive quantities and one re-sent row.
    t0 = dt.datetime(2025, 5, 1, 10, 0)
    rows = []
    for i in range(60):
        inv = t0 + dt.timedelta(hours=7 * i)
        late = dt.timedelta(hours=30) if i % 9 == 0 else dt.timedelta(minutes=5)
        cust = None if i % 11 == 0 else ("" if i % 13 == 0 else f"c{i % 7}")
        rows.append((f"i{i}", f"p{i % 5}", None, (i % 4) - 1, inv, 1.0, cust,
                     "Italy" if i % 3 else "italy ", inv + late))
    rows.append(rows[5])
    return rows


def write_parts(spark, rows, folder, schema, pieces):
    os.makedirs(folder, exist_ok=True)
    step = (len(rows) + pieces - 1) // pieces
    for n in range(pieces):
        chunk = rows[n * step:(n + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_part{n}")


def test_popularity_stream_resumes(spark, scratch_dir):
    rows = sales_rows()
    src, ckpt, table = f"{scratch_dir}/src", f"{scratch_dir}/ckpt", f"{scratch_dir}/table"
    half = len(rows) // 2
    write_parts(spark, rows[:half], f"{src}/a", PURCHASES_SCHEMA, 1)
    streaming_popularity(spark, src + "/*/*", ckpt, table)
    write_parts(spark, rows[half:], f"{src}/b", PURCHASES_SCHEMA, 1)
    got = streaming_popularity(spark, src + "/*/*", ckpt, table)
    again = streaming_popularity(spark, src + "/*/*", ckpt, table)
    want = R.popularity_by_country(spark.createDataFrame(rows, PURCHASES_SCHEMA))
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))
    assert_same_rows(spark_rows(again), spark_rows(want, got.columns))


def test_distinct_purchases_stream(spark, scratch_dir):
    rows = sales_rows()
    write_parts(spark, rows, f"{scratch_dir}/src", PURCHASES_SCHEMA, 3)
    got = streaming_distinct_purchases(spark, f"{scratch_dir}/src/*", f"{scratch_dir}/ckpt",
                                       f"{scratch_dir}/table", max_files=1).first()
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    assert got.n_rows == len(rows)
    assert got.n_kept == df.where("quantity > 0").count()
    assert got.n_pairs == R.distinct_purchases(R.filter_sales(df)).count()


def test_windowed_stream_drops_late_rows(spark, scratch_dir):
    rows = sorted(sales_rows(), key=lambda r: r[8])
    write_parts(spark, rows, f"{scratch_dir}/src", PURCHASES_SCHEMA, 3)
    got = streaming_windowed_popularity(spark, f"{scratch_dir}/src/*", f"{scratch_dir}/ckpt",
                                        f"{scratch_dir}/table", max_files=1)
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    on_time = df.where("quantity > 0 AND received_ts <= invoice_ts + INTERVAL 24 HOURS")
    want = (on_time.select(F.to_date("invoice_ts").alias("day"), "product_id",
                           F.coalesce("customer_id", F.lit("")).alias("c"))
            .groupBy("day", "product_id").agg(F.count_distinct("c").alias("popularity")))
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))


def test_label_stream_drops_resent_rows(spark, scratch_dir):
    ts = dt.datetime(2025, 2, 1)
    pts = [(i, ts, 44.4 + i / 100, 11.3 + i / 50, "B00001") for i in range(30)]
    # Made-up re-sent copies and a row with a missing coordinate.
    pts += [pts[3], pts[7], (99, ts, None, 11.0, None)]
    write_parts(spark, pts, f"{scratch_dir}/src", PICKUPS_SCHEMA, 3)
    centers = [(44.5, 11.3), (44.6, 11.4)]
    got = streaming_label_points(spark, f"{scratch_dir}/src/*", f"{scratch_dir}/ckpt",
                                 f"{scratch_dir}/table", centers, max_files=1)
    got = streaming_label_points(spark, f"{scratch_dir}/src/*", f"{scratch_dir}/ckpt",
                                 f"{scratch_dir}/table", centers, max_files=1)
    base = spark.createDataFrame(pts[:30], PICKUPS_SCHEMA).select("point_id", F.array("lat", "lon").alias("vec"))
    want = assign_nearest(base, centers)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))


def test_invoice_dated_ahead_hides_no_later_rows(spark, scratch_dir):
    # Made-up rows: the first file holds an invoice dated 300 days ahead.
    day = dt.datetime(2025, 5, 1, 10, 0)
    row = lambda customer, invoiced, received: ("i", "p", None, 1, invoiced, 1.0, customer, "Italy", received)
    src, ckpt, table = f"{scratch_dir}/src", f"{scratch_dir}/ckpt", f"{scratch_dir}/table"
    write_parts(spark, [row("a", day, day), row("a", day + dt.timedelta(days=300), day)], f"{src}/a", PURCHASES_SCHEMA, 1)
    streaming_windowed_popularity(spark, src + "/*/*", ckpt, table)
    later = day + dt.timedelta(hours=2)
    write_parts(spark, [row("b", day, later), row("a", later, later)], f"{src}/b", PURCHASES_SCHEMA, 1)
    got = streaming_windowed_popularity(spark, src + "/*/*", ckpt, table).collect()
    assert sorted(r.popularity for r in got) == [1, 2]
