"""UTC calendar fields of timestamps, independent of the session time zone.

Spark renders timestamps in ``spark.sql.session.timeZone``; these helpers
work from epoch seconds instead, so days, months and hours are UTC whatever
the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / 3600), F.lit(24)).cast("int")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time ('YYYY-MM-DD[ HH:MM[:SS]]')."""
    t = text.strip().replace("T", " ")
    if len(t) == 10:
        t += " 00:00:00"
    elif len(t) == 16:
        t += ":00"
    return F.to_timestamp(F.lit(t + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def parse_utc_minutes(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM' read as UTC; NULL when it names no real time."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mmXXX"))
