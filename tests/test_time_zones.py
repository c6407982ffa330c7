"""Results do not depend on the session time zone."""

import contextlib

import pytest

from giftmart.plans import analytics, enrichment
from tests.helpers import spark_rows


@contextlib.contextmanager
def session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_dates_and_months_are_zone_free(spark, sf001, zone):
    jobs = (enrichment.run_clean_transactions, enrichment.run_quantity_by_date,
            analytics.run_rating_trend_by_month, analytics.run_late_message_report)
    utc = [sorted(spark_rows(job(spark, sf001)), key=repr) for job in jobs]
    with session_zone(spark, zone):
        other = [sorted(spark_rows(job(spark, sf001)), key=repr) for job in jobs]
    assert other == utc
