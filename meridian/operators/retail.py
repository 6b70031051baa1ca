"""Popularity of products in a sales log: distinct buyers per product.

Semantics shared by every operator here:

* a row is *kept* when its quantity is positive and, unless the country is
  ``'all'``, its country equals the parameter byte for byte;
* a null customer is the customer ``''``, the same as an empty id;
* ids, products and countries are exact strings (case and spaces matter);
* popularity counts distinct customers, never rows or units.

Distinct counts are planned by Spark as a two-level aggregation: rows are
first deduplicated on (product, customer) with a shuffle on both keys, then
counted per product from one partial count per partition. A product holding
a large share of the log therefore never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.dealing import deal
from meridian.functions.ranking import global_rank, small_rank
from meridian.functions.time import utc_month, utc_timestamp

ALL = "all"
#: Tasks that share the rows of one product before approximate counts.
PRODUCT_SHARES = 4


def _check_h(h, minimum: int = 0) -> int:
    if isinstance(h, bool) or not isinstance(h, int):
        raise ValueError(f"h must be an integer, got {h!r}")
    if h < minimum:
        raise ValueError(f"h must be >= {minimum}, got {h}")
    return h


def filter_sales(tx: DataFrame, country: str = ALL) -> DataFrame:
    """Rows with a positive quantity, in ``country`` or in every country for 'all'."""
    kept = tx.where(F.col("quantity") > 0)
    if country != ALL:
        kept = kept.where(F.col("country") == F.lit(country))
    return kept


def project_purchases(tx: DataFrame) -> DataFrame:
    """(product_id, customer_id) of each row, repeats kept, null customer as ''."""
    return tx.select("product_id", F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_purchases(tx: DataFrame) -> DataFrame:
    """Distinct (product_id, customer_id) pairs among the rows given."""
    return project_purchases(tx).distinct()


def product_popularity(tx: DataFrame) -> DataFrame:
    """Distinct customers per product among the rows given."""
    return (project_purchases(tx).groupBy("product_id")
            .agg(F.count_distinct("customer_id").alias("popularity")))


def popularity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Popularity by counting distinct (product, customer) pairs per product."""
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


def customer_bucket(customer: Column, buckets: int) -> Column:
    """Bucket of a customer: a hash of the id, so each customer has one bucket."""
    return F.pmod(F.xxhash64(customer), F.lit(buckets)).cast("int")


def bucketed_popularity(tx: DataFrame, buckets: int) -> DataFrame:
    """Popularity in two stages: distinct customers within each customer
    bucket, then a sum over buckets. Exact, because a customer lies in one
    bucket only; the first stage spreads a hot product over ``buckets`` keys."""
    if buckets < 1:
        raise ValueError("buckets must be >= 1")
    pp = project_purchases(tx).withColumn("bucket", customer_bucket(F.col("customer_id"), buckets))
    per_bucket = pp.groupBy("product_id", "bucket").agg(F.count_distinct("customer_id").alias("n"))
    return per_bucket.groupBy("product_id").agg(F.sum("n").cast("long").alias("popularity"))


def purchase_counts(tx: DataFrame) -> DataFrame:
    """Rows per product, repeats included."""
    return tx.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows"))


def _by_popularity() -> list[Column]:
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The h most popular products, ties by product_id, ranked 1..h."""
    _check_h(h, 1)
    top = popularity.orderBy(*_by_popularity()).limit(h)
    return small_rank(top, _by_popularity()).select("rank", "product_id", "popularity")


def list_products(popularity: DataFrame) -> DataFrame:
    """Every product in binary string order of product_id, ranked 1, 2, ..."""
    ranked = global_rank(popularity, [F.col("product_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "popularity")


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """Distinct customers per (country, product) over kept rows of every country."""
    kept = filter_sales(tx, ALL)
    return (kept.select("country", "product_id",
                        F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"))
            .groupBy("country", "product_id")
            .agg(F.count_distinct("customer_id").alias("popularity")))


def top_products_per_country(tx: DataFrame, h: int) -> DataFrame:
    """Each country's h most popular products.

    The filter on ``row_number`` lets Spark keep only the top h of each
    country inside every partition before the shuffle (a window group limit).
    """
    from pyspark.sql import Window

    _check_h(h, 1)
    pop = popularity_by_country(tx)
    w = Window.partitionBy("country").orderBy(*_by_popularity())
    return (pop.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= h)
            .select("country", "rank", "product_id", "popularity"))


def country_summary(tx: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country spelling: rows, kept rows, buyers, products, pairs, and
    whether the spelling is on the country list."""
    rows = tx.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("quantity") > 0, 1).otherwise(0)).cast("long").alias("n_kept"))
    triples = (filter_sales(tx, ALL)
               .select("country", "product_id",
                       F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"))
               .distinct())
    pairs = triples.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"))
    listed = countries.select("country").distinct().withColumn("listed", F.lit(True))
    out = (rows.join(pairs, "country", "left")
           .join(listed, "country", "full_outer"))
    zero = F.lit(0).cast("long")
    return out.select(
        "country",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_kept", zero).alias("n_kept"),
        F.coalesce("n_customers", zero).alias("n_customers"),
        F.coalesce("n_products", zero).alias("n_products"),
        F.coalesce("n_pairs", zero).alias("n_pairs"),
        F.coalesce("listed", F.lit(False)).alias("listed"))


def customer_breadth(tx: DataFrame) -> DataFrame:
    """Per customer: distinct products and distinct invoices among kept rows."""
    kept = filter_sales(tx, ALL).withColumn(
        "customer_id", F.coalesce(F.col("customer_id"), F.lit("")))
    return kept.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("invoice_no").alias("n_invoices"))


def popularity_by_month(tx: DataFrame) -> DataFrame:
    """Distinct customers per (calendar month of invoice_ts, product)."""
    kept = filter_sales(tx, ALL)
    return (kept.select(utc_month("invoice_ts").alias("month"), "product_id",
                        F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"))
            .groupBy("month", "product_id")
            .agg(F.count_distinct("customer_id").alias("popularity")))


def popularity_change(tx: DataFrame, period_a: tuple, period_b: tuple) -> DataFrame:
    """Distinct customers per product in two half-open periods of invoice_ts
    (bounds read as UTC).

    Rows are tagged with their period and deduplicated on (product, period,
    customer) once, instead of two conditional distinct counts, which Spark
    would run by duplicating every row.
    """
    def ts(x):
        if isinstance(x, dt.datetime):
            if x.tzinfo is not None:
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return utc_timestamp(x.strftime("%Y-%m-%d %H:%M:%S"))
        return utc_timestamp(str(x))

    a0, a1 = map(ts, period_a)
    b0, b1 = map(ts, period_b)
    t = F.col("invoice_ts")
    in_a, in_b = (t >= a0) & (t < a1), (t >= b0) & (t < b1)
    kept = filter_sales(tx, ALL).where(in_a | in_b)
    tagged = kept.select(
        "product_id", F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"),
        F.explode(F.array_compact(F.array(F.when(in_a, F.lit("a")), F.when(in_b, F.lit("b"))))).alias("period"))
    per = tagged.groupBy("product_id", "period").agg(F.count_distinct("customer_id").alias("n"))
    out = per.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "a", F.col("n"))), F.lit(0)).cast("long").alias("pop_a"),
        F.coalesce(F.sum(F.when(F.col("period") == "b", F.col("n"))), F.lit(0)).cast("long").alias("pop_b"))
    return out.withColumn("change", F.col("pop_b") - F.col("pop_a"))


def approx_product_popularity(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per product with HyperLogLog++.

    Each product keeps a fixed-size sketch (about 2**12 registers at the
    default relative error), merged across partitions, so memory per product
    does not grow with its customers. Rows are dealt by product first, to more tasks
    the more rows there are, so a task keeps the sketches of a few products only;
    common products are shared by several tasks.
    """
    share = F.pmod(F.xxhash64("customer_id"), F.lit(PRODUCT_SHARES))
    pp = deal(project_purchases(tx), tx.count(), F.col("product_id"), share)
    return pp.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_popularity"))


def approx_top_products(tx: DataFrame, h: int, rsd: float = 0.02) -> DataFrame:
    """The h products with the greatest estimated popularity."""
    _check_h(h, 1)
    order = [F.col("approx_popularity").desc(), F.col("product_id").asc()]
    top = approx_product_popularity(tx, rsd).orderBy(*order).limit(h)
    return small_rank(top, order).select("rank", "product_id", "approx_popularity")


def popularity_consistency_check(tx: DataFrame, buckets: int = 16) -> DataFrame:
    """Popularity three independent ways, side by side per product."""
    by_distinct = product_popularity(tx).withColumnRenamed("popularity", "by_distinct")
    by_pairs = popularity_from_pairs(distinct_purchases(tx)).withColumnRenamed("popularity", "by_pairs")
    by_buckets = bucketed_popularity(tx, buckets).withColumnRenamed("popularity", "by_buckets")
    return (by_distinct.join(by_pairs, "product_id", "full_outer")
            .join(by_buckets, "product_id", "full_outer")
            .select("product_id", "by_distinct", "by_pairs", "by_buckets"))


def popularity_by_region(tx: DataFrame, countries: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Distinct customers per (region, product) over kept rows of every country.

    Regions come from the country list; spellings missing from it count
    under ``unknown``. The list is a small reference table, so Spark
    broadcasts it when its size estimate is under the broadcast threshold.
    """
    kept = filter_sales(tx, ALL).select(
        "country", "product_id", F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"))
    regions = countries.select("country", "region").dropDuplicates(["country"])
    tagged = kept.join(regions, "country", "left").withColumn(
        "region", F.coalesce(F.col("region"), F.lit(unknown)))
    return (tagged.groupBy("region", "product_id")
            .agg(F.count_distinct("customer_id").alias("popularity")))
