"""Laws that tie queries together and make results independent of partitioning."""

import contextlib

from pyspark.sql import functions as F

from giftmart.plans import analytics, enrichment
from tests.helpers import spark_rows


def test_fanout_rows_sum_to_the_joined_table(spark, odd_dir, tmp_path):
    fan = analytics.run_join_fanout_by_customer(spark, odd_dir)
    joined = enrichment.run_enrich_transactions_batch(spark, odd_dir, out=str(tmp_path / "j"))
    assert fan.agg(F.sum("joined_rows")).first()[0] == joined.count()
    assert abs(fan.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_left_join_rows_are_lines_times_max_one_review(spark, odd_dir):
    left = enrichment.run_join_customer_reviews_left(spark, odd_dir)
    fan = analytics.run_join_fanout_by_customer(spark, odd_dir)
    lines = enrichment.clean_lines(spark, odd_dir).count()
    matched_lines = fan.agg(F.sum("n_lines")).first()[0]
    joined_rows = fan.agg(F.sum("joined_rows")).first()[0]
    assert left.count() == lines - matched_lines + joined_rows


@contextlib.contextmanager
def shuffle_partitions(spark, n):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs = (enrichment.run_refresh_marts, analytics.run_top_products_per_country,
            analytics.run_transaction_quality_report, analytics.run_cohort_retention)
    with shuffle_partitions(spark, 1):
        one = [sorted(spark_rows(job(spark, sf001)), key=repr) for job in jobs]
    with shuffle_partitions(spark, 37):
        many = [sorted(spark_rows(job(spark, sf001)), key=repr) for job in jobs]
    assert one == many
