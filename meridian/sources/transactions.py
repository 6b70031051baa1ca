"""Raw sales lines: parse the comma-separated drop files, quarantine the rest.

A well-formed line has eight fields: invoice, stock code, description,
quantity, invoice time, unit price, customer, country. Fields are used as
they stand, never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.parsing import sales_line_reason, split_fields
from meridian.functions.time import parse_utc_minutes


def classify_sales_lines(lines: DataFrame, full: bool = False) -> DataFrame:
    """Add ``_f`` (the fields) and ``reason`` (NULL for a valid line)."""
    fields = split_fields("line")
    return (lines.withColumn("_f", fields)
            .withColumn("reason", sales_line_reason(F.col("_f"), full)))


def scan_transactions(lines: DataFrame) -> DataFrame:
    """Valid lines as (file_name, line_no, product_id, quantity, customer_id, country).

    Valid means eight fields and an integer quantity; an empty customer
    stays ''. Identical lines of different files stay separate rows.
    """
    c = classify_sales_lines(lines).where(F.col("reason").isNull())
    f = F.col("_f")
    return c.select("file_name", "line_no",
                    f[1].alias("product_id"), f[3].cast("long").alias("quantity"),
                    f[6].alias("customer_id"), f[7].alias("country"))


def quarantine_lines(lines: DataFrame, full: bool = True) -> DataFrame:
    """Lines failing a rule: file_name, line_no, the first rule broken, the line."""
    c = classify_sales_lines(lines, full).where(F.col("reason").isNotNull())
    return c.select("file_name", "line_no", "reason", "line")


def typed_sales_lines(lines: DataFrame) -> DataFrame:
    """Fully valid lines as typed sales rows, keyed by (file_name, line_no)."""
    c = classify_sales_lines(lines, full=True).where(F.col("reason").isNull())
    f = F.col("_f")

    def nullable(x):
        return F.when(x == "", F.lit(None).cast("string")).otherwise(x)

    return c.select(
        "file_name", "line_no",
        f[0].alias("invoice_no"), f[1].alias("product_id"), nullable(f[2]).alias("description"),
        f[3].cast("long").alias("quantity"),
        parse_utc_minutes(f[4]).alias("invoice_ts"),
        f[5].cast("double").alias("unit_price"),
        nullable(f[6]).alias("customer_id"), f[7].alias("country"))


def resent_copies(lines: DataFrame) -> DataFrame:
    """Names of '-resent.csv' files whose lines equal, line for line, those of
    the file of the same name without '-resent'.

    Only the lines of re-sent files are joined to their twins, on
    (original name, line_no, line); a file is a copy when every line matches
    and both files have the same number of lines.
    """
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    resent = (lines.where(F.col("file_name").endswith("-resent.csv"))
              .withColumn("_orig", F.regexp_replace("file_name", r"-resent\.csv$", ".csv")))
    twins = lines.select(F.col("file_name").alias("_orig"), "line_no", "line")
    matched = (resent.join(twins, ["_orig", "line_no", "line"])
               .groupBy("file_name", "_orig").agg(F.count(F.lit(1)).alias("_m")))
    mine = counts.select("file_name", F.col("_n").alias("_n_self"))
    theirs = counts.select(F.col("file_name").alias("_orig"), F.col("_n").alias("_n_orig"))
    return (matched.join(mine, "file_name").join(theirs, "_orig")
            .where((F.col("_m") == F.col("_n_self")) & (F.col("_m") == F.col("_n_orig")))
            .select("file_name"))


def without_resent(lines: DataFrame) -> DataFrame:
    """Lines of every file except exact re-sent copies of another file."""
    return lines.join(resent_copies(lines), "file_name", "left_anti")
