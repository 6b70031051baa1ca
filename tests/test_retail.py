"""Popularity operators on a small built sales log with repeats, returns,
a zero quantity, an empty customer, a tie, and ids whose string and numeric
orders differ."""

import datetime as dt

import pytest

from meridian.functions import dealing
from meridian.operators import retail as R
from meridian.plans.retail_jobs import popularity_report, popularity_report_from_files
from meridian.sources.tables import PURCHASES_SCHEMA

LINES = [
    "t1,A1,mug,2,d,1.5,c1,Italy",
    "t1,A1,mug,1,d,1.5,c1,Italy",
    "t2,A1,mug,3,d,1.5,c2,France",
    "t3,10,pen,1,d,0.5,c1,Italy",
    "t4,10,pen,-1,d,0.5,c3,Italy",
    "t5,9,ink,0,d,2.0,c2,Italy",
    "t6,9,ink,4,d,2.0,,Italy",
    "t7,9,ink,5,d,2.0,c3,United_Kingdom",
]


@pytest.fixture()
def tx(spark):
    ts = dt.datetime(2025, 3, 1, 12, 0)
    rows = []
    for line in LINES:
        f = line.split(",")
        rows.append((f[0], f[1], f[2], int(f[3]), ts, float(f[5]), f[6], f[7], ts))
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def as_dict(df, key="product_id", val="popularity"):
    return {r[key]: r[val] for r in df.collect()}


@pytest.mark.parametrize("country,kept,pairs,pop,counts,top", [
    ("all", 6, 5, {"10": 1, "9": 2, "A1": 2}, {"10": 1, "9": 2, "A1": 3}, "9"),
    ("Italy", 4, 3, {"10": 1, "9": 1, "A1": 1}, {"10": 1, "9": 1, "A1": 2}, "10"),
    ("italy", 0, 0, {}, {}, None),
])
def test_small_log(tx, country, kept, pairs, pop, counts, top):
    k = R.filter_sales(tx, country)
    assert k.count() == kept
    assert R.distinct_purchases(k).count() == pairs
    assert as_dict(R.product_popularity(k)) == pop
    assert as_dict(R.popularity_from_pairs(R.distinct_purchases(k))) == pop
    for b in (1, 4, 64):
        assert as_dict(R.bucketed_popularity(k, b)) == pop
    assert as_dict(R.purchase_counts(k), val="n_rows") == counts
    first = R.top_products(R.product_popularity(k), 1).collect()
    assert (first[0].product_id if first else None) == top


def test_list_order_is_binary(tx):
    got = R.list_products(R.product_popularity(R.filter_sales(tx))).orderBy("rank").collect()
    assert [(r.rank, r.product_id) for r in got] == [(1, "10"), (2, "9"), (3, "A1")]


def test_report_rows_and_counts(tx):
    rep = popularity_report(tx, 0, "all").orderBy("rank").collect()
    assert [r.product_id for r in rep] == ["10", "9", "A1"]
    assert {(r.n_rows, r.n_pairs) for r in rep} == {(8, 5)}
    assert popularity_report(tx, 5, "italy").count() == 0


@pytest.mark.parametrize("h", [-1, 1.5, "2"])
def test_report_rejects_bad_h(tx, h):
    with pytest.raises(ValueError):
        popularity_report(tx, h, "all")


def test_null_and_empty_customer_are_one(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [("i", "p", None, 1, ts, 1.0, None, "X", ts), ("i", "p", None, 1, ts, 1.0, "", "X", ts),
            ("i", "p", None, 1, ts, 1.0, "7 ", "X", ts), ("i", "p", None, 1, ts, 1.0, "7", "X", ts)]
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    assert as_dict(R.product_popularity(df)) == {"p": 3}
    assert as_dict(R.bucketed_popularity(df, 3)) == {"p": 3}


def test_report_from_files_sets_bad_lines_aside(spark):
    # Made-up drop-file lines: a header, a blank line, a nine-field line and a
    # non-integer quantity, next to the small log.
    bad = ["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", "",
           "t8,B2,cup, blue,1,d,1.0,c9,Italy", "t9,B3,cup,1.5,d,1.0,c9,Italy\r"]
    lines = spark.createDataFrame([("drops/f.csv", i + 1, ln) for i, ln in enumerate(LINES + bad)],
                                  "file_name string, line_no bigint, line string")
    rep, quarantine = popularity_report_from_files(lines, 0, "all")
    got = rep.orderBy("rank").collect()
    assert [(r.product_id, r.popularity) for r in got] == [("10", 1), ("9", 2), ("A1", 2)]
    assert {(r.n_rows, r.n_rejected, r.n_pairs) for r in got} == {(12, 4, 5)}
    assert quarantine.count() == 4


def test_approx_within_tolerance(spark, sf001):
    from meridian.sources.tables import read_purchases
    kept = R.filter_sales(read_purchases(spark, sf001))
    exact = as_dict(R.product_popularity(kept))
    approx = as_dict(R.approx_product_popularity(kept), val="approx_popularity")
    assert exact.keys() == approx.keys()
    for p, v in exact.items():
        assert abs(approx[p] - v) <= max(0.1 * v, 1)


def test_top_per_country_uses_group_limit(spark, sf001):
    from meridian.sources.tables import read_purchases
    plan = R.top_products_per_country(read_purchases(spark, sf001), 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_purchases_scan_prunes_columns(spark, sf001):
    from meridian.sources.tables import read_purchases
    plan = R.product_popularity(R.filter_sales(read_purchases(spark, sf001), "Germany")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(country), GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<product_id:string,quantity:bigint,customer_id:string,country:string>" in plan


def test_top_products_plan_is_take_ordered(spark, sf001):
    from meridian.plans.retail_jobs import top_products_job
    plan = top_products_job(spark, sf001, "all", 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_approximate_counts_deal_rows_by_product_first(spark):
    ts = dt.datetime(2025, 3, 1)
    rows = [("t", f"p{n % 200}", None, 1, ts, 1.0, f"c{n}", "Italy", ts) for n in range(2000)]
    tx = spark.createDataFrame(rows, PURCHASES_SCHEMA).repartition(6)
    plan = R.approx_product_popularity(tx)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [product_id" in plan
    assert all(abs(n - 10) <= 1 for n in as_dict(R.approx_product_popularity(tx), val="approx_popularity").values())


def test_approximate_counts_use_more_tasks_for_a_longer_log(spark, monkeypatch):
    ts = dt.datetime(2025, 3, 1)
    tx = spark.createDataFrame([("t", f"p{n}", None, 1, ts, 1.0, "c", "Italy", ts) for n in range(400)], PURCHASES_SCHEMA)
    monkeypatch.setattr(dealing, "TASK_ROWS", 10)
    top = R.approx_top_products(tx, 3)
    assert ", 40" in next(x for x in top._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in x)
    assert [(r.rank, r.product_id, r.approx_popularity) for r in top.collect()] == [(1, "p0", 1.0), (2, "p1", 1.0), (3, "p10", 1.0)]
