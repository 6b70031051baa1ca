"""Popularity jobs: read the sales log of a folder of tables, run one report.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, plus its parameters; the defaults are the everyday settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import retail as R
from meridian.operators import customers
from meridian.operators.baskets import bought_together
from meridian.plans.output import write_table
from meridian.sources.tables import read_countries, read_lines, read_purchases
from meridian.sources.transactions import classify_sales_lines, quarantine_lines, scan_transactions


def filter_sales_job(spark: SparkSession, base: str, country: str = "Italy") -> DataFrame:
    """Kept sales rows of one country (or 'all'), all columns unchanged."""
    return R.filter_sales(read_purchases(spark, base), country)


def project_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    """(product, customer) of every kept row, repeats kept."""
    return R.project_purchases(R.filter_sales(read_purchases(spark, base), R.ALL))


def row_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the sales log before any filter."""
    return R.row_count(read_purchases(spark, base))


def distinct_purchases_job(spark: SparkSession, base: str, country: str = "all") -> DataFrame:
    """Distinct (product, customer) pairs among kept rows."""
    return R.distinct_purchases(R.filter_sales(read_purchases(spark, base), country))


def product_popularity_job(spark: SparkSession, base: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product among kept rows."""
    return R.product_popularity(R.filter_sales(read_purchases(spark, base), country))


def popularity_from_pairs_job(spark: SparkSession, base: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product by counting distinct pairs."""
    kept = R.filter_sales(read_purchases(spark, base), country)
    return R.popularity_from_pairs(R.distinct_purchases(kept))


def bucketed_popularity_job(spark: SparkSession, base: str, country: str = "all",
                            buckets: int = 4) -> DataFrame:
    """Distinct buyers per product in two stages over customer buckets."""
    return R.bucketed_popularity(R.filter_sales(read_purchases(spark, base), country), buckets)


def purchase_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Kept rows per product."""
    return R.purchase_counts(R.filter_sales(read_purchases(spark, base), R.ALL))


def top_products_job(spark: SparkSession, base: str, country: str = "all", h: int = 10) -> DataFrame:
    """The h products with the most distinct buyers."""
    R._check_h(h, 1)
    return R.top_products(product_popularity_job(spark, base, country), h)


def list_products_job(spark: SparkSession, base: str, country: str = "Italy") -> DataFrame:
    """Every product's popularity in binary product_id order."""
    return R.list_products(product_popularity_job(spark, base, country))


def popularity_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return R.popularity_by_country(read_purchases(spark, base))


def top_products_per_country_job(spark: SparkSession, base: str, h: int = 3) -> DataFrame:
    return R.top_products_per_country(read_purchases(spark, base), h)


def country_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return R.country_summary(read_purchases(spark, base), read_countries(spark, base))


def customer_breadth_job(spark: SparkSession, base: str) -> DataFrame:
    return R.customer_breadth(read_purchases(spark, base))


def popularity_consistency_check_job(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    return R.popularity_consistency_check(R.filter_sales(read_purchases(spark, base), R.ALL), buckets)


def popularity_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return R.popularity_by_month(read_purchases(spark, base))


def popularity_change_job(spark: SparkSession, base: str,
                          period_a=("2025-01-01", "2025-07-01"),
                          period_b=("2025-07-01", "2026-01-01")) -> DataFrame:
    return R.popularity_change(read_purchases(spark, base), period_a, period_b)


def approx_product_popularity_job(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_product_popularity(R.filter_sales(read_purchases(spark, base), R.ALL))


def approx_top_products_job(spark: SparkSession, base: str, h: int = 10) -> DataFrame:
    return R.approx_top_products(R.filter_sales(read_purchases(spark, base), R.ALL), h)


# ---------------------------------------------------------------- the report


def popularity_report(tx: DataFrame, h: int, country: str = "all") -> DataFrame:
    """Row count, distinct pair count and the top h products (all when h = 0).

    One plan: the kept rows are deduplicated on (product, customer) once;
    popularity counts those pairs per product, and n_pairs is the sum of
    the popularities. n_rows and n_pairs are scalar subqueries, so they are
    computed once and repeated on every row without a join.
    """
    R._check_h(h, 0)
    pairs = R.distinct_purchases(R.filter_sales(tx, country))
    pop = R.popularity_from_pairs(pairs)
    n_rows = tx.agg(F.count(F.lit(1))).scalar()
    n_pairs = pop.agg(F.coalesce(F.sum("popularity"), F.lit(0)).cast("long")).scalar()
    if h > 0:
        ranked = R.top_products(pop, h)
    else:
        ranked = R.list_products(pop)
    return ranked.select("rank", "product_id", "popularity",
                         n_rows.alias("n_rows"), n_pairs.alias("n_pairs"))


def popularity_report_job(spark: SparkSession, base: str, h: int = 5, country: str = "all",
                          table: str = "popularity_report") -> DataFrame:
    """The popularity report of the typed sales log, written as a table."""
    R._check_h(h, 0)
    report = popularity_report(read_purchases(spark, base), h, country)
    return write_table(report, table)


def popularity_report_from_files(lines: DataFrame, h: int, country: str = "all") -> tuple[DataFrame, DataFrame]:
    """The popularity report over raw drop-file lines, and the quarantined lines.

    n_rows counts every line; invalid lines count in n_rejected. Re-sent
    copies add nothing to pairs or popularity, because pairs are distinct.
    """
    R._check_h(h, 0)
    classified = classify_sales_lines(lines)
    f = F.col("_f")
    valid = classified.where(F.col("reason").isNull()).select(
        f[1].alias("product_id"), f[3].cast("long").alias("quantity"),
        f[6].alias("customer_id"), f[7].alias("country"))
    pairs = R.distinct_purchases(R.filter_sales(valid, country))
    pop = R.popularity_from_pairs(pairs)
    counts = lines.agg(F.count(F.lit(1))).scalar()
    rejected = classified.where(F.col("reason").isNotNull()).agg(F.count(F.lit(1))).scalar()
    n_pairs = pop.agg(F.coalesce(F.sum("popularity"), F.lit(0)).cast("long")).scalar()
    ranked = R.top_products(pop, h) if h > 0 else R.list_products(pop)
    report = ranked.select("rank", "product_id", "popularity", counts.alias("n_rows"),
                           rejected.alias("n_rejected"), n_pairs.alias("n_pairs"))
    quarantine = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return report, quarantine


def popularity_report_from_files_job(spark: SparkSession, base: str, h: int = 5, country: str = "all",
                                     table: str = "popularity_report_from_files") -> DataFrame:
    """Report from the raw drop files; malformed lines go to a quarantine table."""
    R._check_h(h, 0)
    report, quarantine = popularity_report_from_files(read_lines(spark, base, "purchase_lines"), h, country)
    write_table(quarantine, table + "_quarantine")
    return write_table(report, table)


def scan_transactions_job(spark: SparkSession, base: str,
                          quarantine_table: str = "transaction_quarantine") -> DataFrame:
    """Parse raw sales lines; lines that do not parse go to a quarantine table."""
    lines = read_lines(spark, base, "purchase_lines")
    write_table(quarantine_lines(lines, full=False), quarantine_table)
    return scan_transactions(lines)


def purchase_line_quarantine_job(spark: SparkSession, base: str,
                                 table: str = "purchase_line_quarantine") -> DataFrame:
    """Malformed raw sales lines with the first rule each breaks, as a table."""
    return write_table(quarantine_lines(read_lines(spark, base, "purchase_lines"), full=True), table)



def popularity_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers per product in each region of the country list."""
    return R.popularity_by_region(read_purchases(spark, base), read_countries(spark, base))


def bought_together_job(spark: SparkSession, base: str, least: int = 10) -> DataFrame:
    return bought_together(read_purchases(spark, base), least)


def product_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and units of each product that remain after returns."""
    return customers.product_returns(read_purchases(spark, base))


def customer_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first month who buy again in each later month."""
    return customers.customer_retention(read_purchases(spark, base))


def product_recommendations_job(spark: SparkSession, base: str, n: int = 10, least: int = 5,
                                table: str = "product_recommendations") -> DataFrame:
    """Products for every customer that others with the same purchases buy, written as a table."""
    return write_table(customers.recommend_products(read_purchases(spark, base), n, least), table)
