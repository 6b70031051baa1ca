"""Loading drop files exactly once, and the running popularity table."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from meridian.functions import dealing
from meridian.operators import retail as R
from meridian.plans.sales_tables import clean_purchases, dedup_purchases, ingest_purchase_files, merge_days, sales_quality_report
from meridian.sources.tables import COUNTRIES_SCHEMA, PURCHASES_SCHEMA

from .helpers import assert_same_rows, spark_rows
from .test_streaming import sales_rows

GOOD = "1,P1,desc,3,2025-01-02 10:00,1.50,C1,Italy"


def lines_frame(spark, files):
    rows = [(name, i + 1, ln) for name, lines in files.items() for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_once_and_skip_resent(spark, scratch_dir):
    # Made-up drop files: a re-sent copy, a re-sent name without an original,
    # and a line whose invoice time names no real day.
    files = {
        "drops/2025-01-02/a.csv": [GOOD, "2,P2,,4,2025-01-02 11:00,2,,France", "3,P3,x,1,2025-02-30 10:00,1,C,Italy"],
        "drops/2025-01-02/a-resent.csv": [GOOD, "2,P2,,4,2025-01-02 11:00,2,,France",
                                          "3,P3,x,1,2025-02-30 10:00,1,C,Italy"],
        "drops/2025-01-03/b-resent.csv": [GOOD],
    }
    table = f"{scratch_dir}/sales"
    first = ingest_purchase_files(lines_frame(spark, files), table).collect()
    assert sorted((r.file_name, r.line_no) for r in first) == [
        ("drops/2025-01-02/a.csv", 1), ("drops/2025-01-02/a.csv", 2), ("drops/2025-01-03/b-resent.csv", 1)]
    row2 = [r for r in first if r.line_no == 2 and r.file_name.endswith("a.csv")][0]
    assert row2.description is None and row2.customer_id is None and row2.quantity == 4
    again = ingest_purchase_files(lines_frame(spark, files), table).count()
    assert again == 3
    files["drops/2025-01-04/c.csv"] = [GOOD.replace("P1", "P9")]
    assert ingest_purchase_files(lines_frame(spark, files), table).count() == 4


def test_merge_day_by_day_equals_batch(spark, scratch_dir):
    rows = sales_rows()
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    days = sorted({r[8].date() for r in rows})
    table = f"{scratch_dir}/running"
    for d in days[:3]:
        merge_days(df, table, [d])
    merge_days(df, table, [days[1]])
    got = merge_days(df, table)
    kept = R.filter_sales(df).select("product_id", F.coalesce("customer_id", F.lit("")).alias("c"),
                                     F.to_date("received_ts").alias("day"))
    want = kept.groupBy("product_id").agg(F.count_distinct("c").alias("popularity"),
                                          F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))
    assert_same_rows(spark_rows(merge_days(df, table, [days[2]])), spark_rows(want, got.columns))


def test_quality_report_and_dedup(spark):
    rows = sales_rows()
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    countries = spark.createDataFrame([("Italy", "IT", "Europe")], COUNTRIES_SCHEMA)
    q = sales_quality_report(df, countries).first()
    assert q.n_rows == len(rows) and q.n_repeated == 1
    assert q.n_unlisted_country == sum(1 for r in rows if r[7] != "Italy")
    assert q.n_nonpositive == sum(1 for r in rows if r[3] <= 0)
    assert q.n_late == sum(1 for r in rows if r[8] > r[4] + dt.timedelta(hours=24))
    assert dedup_purchases(df).count() == len(rows) - 1


def test_days_merged_out_of_order_count_a_buyer_once(spark, scratch_dir):
    # Made-up sales: one customer buys the same product on two days.
    rows = [("1", "A", 1, "c1", "Italy", f"2025-01-0{d} 10:00:00") for d in (3, 5)]
    tx = spark.createDataFrame(rows, "invoice_no string, product_id string, quantity long, customer_id string, "
                                     "country string, received string")
    tx = tx.withColumn("received_ts", F.to_timestamp("received"))
    merge_days(tx, f"{scratch_dir}/t", [dt.date(2025, 1, 5)])
    got = merge_days(tx, f"{scratch_dir}/t").collect()
    assert [(r.product_id, r.popularity) for r in got] == [("A", 1)]


def test_rows_loaded_later_for_a_merged_day_count(spark, scratch_dir):
    # Made-up sales: a second customer's row of the same day arrives after the first merge.
    rows = [("1", "A", 1, c, "Italy", "2025-01-03 10:00:00") for c in ("c1", "c2")]
    tx = spark.createDataFrame(rows, "invoice_no string, product_id string, quantity long, customer_id string, "
                                     "country string, received string")
    tx = tx.withColumn("received_ts", F.to_timestamp("received"))
    merge_days(tx.where("customer_id = 'c1'"), f"{scratch_dir}/t")
    for _ in range(2):
        got = merge_days(tx, f"{scratch_dir}/t").collect()
        assert [(r.product_id, r.popularity) for r in got] == [("A", 2)]


def test_half_written_ledger_repeats_no_line(spark, scratch_dir):
    line = "1,A,name,2,2025-01-03 10:00,1.5,c1,Italy"
    files = lines_frame(spark, {"drops/a.csv": [line], "drops/b.csv": [line.replace("c1", "c2")]})
    table = f"{scratch_dir}/sales"
    assert ingest_purchase_files(files, table).count() == 2
    ledger = spark.read.parquet(f"{table}/ledger").where("file_name like '%a.csv'").collect()
    spark.createDataFrame(ledger).write.parquet(f"{scratch_dir}/half/ledger")
    for part in ("rows", "quarantine"):
        if os.path.exists(f"{table}/{part}"):
            shutil.copytree(f"{table}/{part}", f"{scratch_dir}/half/{part}")
    assert ingest_purchase_files(files, f"{scratch_dir}/half").count() == 2


def test_repaired_rows_are_compared_by_more_tasks_in_a_longer_log(spark, monkeypatch):
    # Made-up sales: each of 200 rows comes twice, once with outer spaces.
    ts = dt.datetime(2025, 3, 1)
    rows = [(f"{n}", f"{space}p{n}", None, 1, ts, -0.0 if space else 0.0, None, "Italy", ts) for n in range(200) for space in ("", " ")]
    tx = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    countries = spark.createDataFrame([("Italy", "IT", "Europe")], COUNTRIES_SCHEMA)
    monkeypatch.setattr(dealing, "TASK_ROWS", 10)
    for clean, n in ((clean_purchases(tx, countries), 200), (dedup_purchases(tx), 400)):
        assert clean.rdd.getNumPartitions() == 40
        assert clean.count() == n
