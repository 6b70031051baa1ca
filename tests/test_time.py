"""Days, months and hours are UTC whatever the session time zone says."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.functions.time import parse_utc_minutes, utc_date, utc_hour, utc_month, utc_timestamp
from meridian.plans.retail_jobs import popularity_by_month_job
from meridian.plans.sql import load


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_fields_are_utc(pacific):
    ts = utc_timestamp("2025-03-01 02:30")
    row = pacific.range(1).select(utc_date(ts).alias("d"), utc_month(ts).alias("m"), utc_hour(ts).alias("h"),
                                  parse_utc_minutes(F.lit("2025-02-30 10:00")).alias("bad"),
                                  F.unix_seconds(parse_utc_minutes(F.lit("2025-03-01 02:30"))).alias("s")).first()
    assert (row.d, row.m, row.h, row.bad) == (dt.date(2025, 3, 1), dt.date(2025, 3, 1), 2, None)
    assert row.s == int(dt.datetime(2025, 3, 1, 2, 30, tzinfo=dt.timezone.utc).timestamp())
