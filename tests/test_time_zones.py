"""Lags and hours of stored wall-clock times do not depend on the session time zone."""

import datetime as dt

import pytest

from tradelens.plans.loading import late_listing_report


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_lag_across_a_clock_change(spark, zone):
    rows = [("b", dt.datetime(2026, 3, 8, 12, 30), dt.datetime(2026, 3, 7, 12, 0))]
    raw = spark.createDataFrame(rows, "batch_id string, landed_at timestamp_ntz, scraped_at timestamp_ntz")
    (row,) = late_listing_report(raw, 24).collect()
    assert (row.late_rows, row.max_lag_hours) == (1, 24.5)
