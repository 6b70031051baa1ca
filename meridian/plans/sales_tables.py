"""Jobs that maintain sales tables: cleaning, quality figures, loading raw
drop files exactly once, and a running popularity table merged day by day."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dealing import distinct_rows
from meridian.functions.time import utc_date
from meridian.operators import retail as R
from meridian.plans.output import write_table
from meridian.session import checkpoint_root, warehouse_path
from meridian.sources.tables import read_countries, read_lines, read_purchases
from meridian.sources.transactions import classify_sales_lines, typed_sales_lines, without_resent
from meridian.streaming.common import read_if_exists


def sales_quality_report(tx: DataFrame, countries: DataFrame) -> DataFrame:
    """One row of dirt figures over the whole sales log.

    Everything but the repeat count comes from one scan with conditional
    sums; the country list is small and joined by broadcast when Spark's
    size estimate allows. Repeats are rows minus distinct rows, a scalar
    subquery over one more aggregation.
    """
    listed = countries.select(F.col("country").alias("_listed")).distinct()
    marked = tx.join(listed, tx["country"] == listed["_listed"], "left")
    late = F.col("received_ts") > F.col("invoice_ts") + F.expr("INTERVAL 24 HOURS")
    n_distinct = dedup_purchases(tx).agg(F.count(F.lit(1))).scalar()

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return marked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - n_distinct).alias("n_repeated"),
        count_if(F.col("customer_id").isNull() | (F.col("customer_id") == "")).alias("n_null_customer"),
        count_if(F.col("quantity") <= 0).alias("n_nonpositive"),
        count_if(F.col("_listed").isNull()).alias("n_unlisted_country"),
        count_if(F.coalesce(late, F.lit(False))).alias("n_late"))


def sales_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_quality_report(read_purchases(spark, base), read_countries(spark, base))


def dedup_purchases(tx: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, nulls equal to nulls."""
    return distinct_rows(tx, tx.count())


def dedup_purchases_job(spark: SparkSession, base: str, table: str = "purchases_dedup") -> DataFrame:
    """Write the sales log without re-sent duplicate rows, as a table."""
    return write_table(dedup_purchases(read_purchases(spark, base)), table)


SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_purchases(tx: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per distinct row of the sales log after unifying its spellings.

    Outer spaces go from products, customers and countries, products get ASCII
    capitals, empty customers become null, and a country gets the listed
    spelling that differs in ASCII case only (the least of several). Unlisted
    countries stay as trimmed. Cleaning again changes nothing.
    """
    # One row for each listed spelling.
    listed = countries.groupBy(F.translate("country", CAPITAL, SMALL).alias("_folded")).agg(F.min("country").alias("_listed"))
    customer = F.trim("customer_id")
    repaired = tx.withColumns({
        "product_id": F.translate(F.trim("product_id"), SMALL, CAPITAL),
        "customer_id": F.when(customer != "", customer), "country": F.trim("country")})
    spelled = repaired.join(listed, F.translate(repaired["country"], CAPITAL, SMALL) == listed["_folded"], "left")
    return distinct_rows(spelled.withColumn("country", F.coalesce("_listed", "country")).select(tx.columns), tx.count())


def clean_purchases_job(spark: SparkSession, base: str, table: str = "purchases_clean") -> DataFrame:
    """Write the repaired sales log as a table."""
    return write_table(clean_purchases(read_purchases(spark, base), read_countries(spark, base)), table)


# ---------------------------------------------------------------- exactly-once loading


def ingest_purchase_files(lines: DataFrame, table: str) -> DataFrame:
    """Load the lines of files not loaded before into the sales table ``table``.

    Layout: ``table/rows`` holds typed rows and ``table/quarantine`` invalid
    lines, both partitioned by ``batch``; ``table/ledger`` lists loaded files
    with their batch and is the commit point. A batch is the set of new
    files of one run, named by a hash of its file names, so a run stopped
    before its ledger entries is redone under the same name and overwrites
    its own partial output. A row counts only if the ledger names its file
    with its batch, so a run stopped while it wrote the ledger loses and
    repeats nothing either. Re-sent copies of a file (same lines under '-resent.csv') are
    skipped. Returns the committed rows.
    """
    spark = lines.sparkSession
    ledger_path, rows_path, bad_path = f"{table}/ledger", f"{table}/rows", f"{table}/quarantine"
    ledger = read_if_exists(spark, ledger_path)
    fresh = without_resent(lines)
    if ledger is not None:
        fresh = fresh.join(ledger.select("file_name"), "file_name", "left_anti")
    files = fresh.select("file_name").distinct()
    batch = files.agg(F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()[0]
    if batch is not None:
        batch = f"files_{batch}"
        (typed_sales_lines(fresh).withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(rows_path))
        bad = classify_sales_lines(fresh, full=True).where(F.col("reason").isNotNull())
        (bad.select("file_name", "line_no", "reason", "line", F.lit(batch).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(bad_path))
        (files.withColumn("batch", F.lit(batch)).checkpoint(eager=True)
         .write.mode("append").parquet(ledger_path))
    ledger, loaded = read_if_exists(spark, ledger_path), read_if_exists(spark, rows_path)
    if ledger is None or loaded is None:
        return typed_sales_lines(lines.limit(0))
    committed = ledger.select("file_name", "batch").distinct()
    return loaded.join(committed, ["file_name", "batch"], "left_semi").drop("batch")


def ingest_purchase_files_job(spark: SparkSession, base: str, table: str = "sales_loaded") -> DataFrame:
    from meridian.streaming.common import run_name
    from meridian.sources.tables import table_path

    checkpoint_root(spark)
    lines = read_lines(spark, base, "purchase_lines")
    target = warehouse_path(spark, run_name(table, table_path(base, "purchase_lines")))
    return ingest_purchase_files(lines, target).select(
        "file_name", "line_no", "invoice_no", "product_id", "description", "quantity", "invoice_ts",
        "unit_price", "customer_id", "country")


# ---------------------------------------------------------------- running popularity table


def merge_days(tx: DataFrame, table: str, days: list | None = None) -> DataFrame:
    """Merge the kept rows of the given received days (when None, all days
    that are new or whose rows have changed) into the running popularity table at ``table``.

    What later merges need is kept beside the table, partitioned by day:
    ``pairs`` holds each (product, customer) under the day it was first
    seen, ``seen`` the products with a kept row that day, ``merged`` the
    number and checksum of the rows each day was merged from. Merging a day
    rewrites exactly its own partitions from rows of earlier days, so doing
    it again changes nothing. The product table (popularity, first and
    last day) is then rebuilt from those two and written in place.
    """
    spark = tx.sparkSession
    pairs_path, seen_path, out_path = f"{table}/pairs", f"{table}/seen", f"{table}/products"
    kept = R.filter_sales(tx, R.ALL).select(
        "product_id", F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"),
        utc_date("received_ts").alias("day"))
    merged_path = f"{table}/merged"
    if days is not None:
        kept = kept.where(F.col("day").isin(list(days)))
    state = kept.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("product_id", "customer_id").cast("decimal(20,0)")).cast("string").alias("checksum"))
    merged = read_if_exists(spark, merged_path)
    if days is None and merged is not None:
        before = merged.select(*(F.col(c).alias(f"_{c}") for c in ("day", "n", "checksum")))
        state = state.join(before, F.col("day").eqNullSafe(F.col("_day")) & (F.col("n") == F.col("_n"))
                           & (F.col("checksum") == F.col("_checksum")), "left_anti")
    state = state.checkpoint(eager=True)
    if days is None and merged is not None:
        changed = state.select(F.col("day").alias("_day"))
        kept = kept.join(changed, F.col("day").eqNullSafe(F.col("_day")), "left_semi").checkpoint(eager=True)
    pairs_now = read_if_exists(spark, pairs_path)
    new_days = [r[0] for r in state.select("day").collect()]
    if new_days:
        first_seen = kept.groupBy("product_id", "customer_id").agg(F.min("day").alias("day"))
        if pairs_now is not None:
            # A pair already seen on an earlier day outside this merge is not new.
            other = pairs_now.where(~F.col("day").isin(new_days)).select(
                F.col("product_id").alias("_p"), F.col("customer_id").alias("_c"), F.col("day").alias("_d"))
            first_seen = first_seen.join(
                other, (F.col("product_id") == F.col("_p")) & (F.col("customer_id") == F.col("_c"))
                & (F.col("_d") < F.col("day")), "left_anti")
        # Range-partitioning by (day, product) before the write keeps each
        # day's rows in few tasks, so a day gets few files however many days
        # a run merges, while a large day still spreads over several tasks.
        first_seen = first_seen.repartitionByRange("day", "product_id").checkpoint(eager=True)
        (first_seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(pairs_path))
        seen = kept.select("product_id", "day").distinct().repartitionByRange("day", "product_id")
        (seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(seen_path))
        # Written last, so that a run stopped before is done again.
        (state.repartitionByRange("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(merged_path))
    pairs_all = read_if_exists(spark, pairs_path)
    seen_all = read_if_exists(spark, seen_path)
    if pairs_all is None or seen_all is None:
        return spark.createDataFrame([], "product_id string, popularity bigint, first_day date, last_day date")
    # Days merged out of order leave a pair under several days.
    buyers = pairs_all.select("product_id", "customer_id").distinct()
    pop = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    span = seen_all.groupBy("product_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    products = pop.join(span, "product_id").select("product_id", "popularity", "first_day", "last_day")
    products.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def popularity_table_merge_job(spark: SparkSession, base: str, table: str = "running_popularity") -> DataFrame:
    from meridian.sources.tables import table_path
    from meridian.streaming.common import run_name

    checkpoint_root(spark)
    target = warehouse_path(spark, run_name(table, table_path(base, "purchases")))
    return merge_days(read_purchases(spark, base), target)
