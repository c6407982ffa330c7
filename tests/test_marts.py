"""Marts and the customer join, compared with their reference SQL."""

import pytest

from giftmart.functions.cleaning import CLEAN_TRANSACTIONS_SQL
from giftmart.operators import enrich, marts
from giftmart.plans import enrichment
from tests.helpers import assert_same_multiset, assert_sorted, duck, duck_rows, spark_rows

MARTS = [
    ("quantity_by_country", enrichment.run_quantity_by_country, marts.QUANTITY_BY_COUNTRY_SQL, 1, True),
    ("quantity_by_date", enrichment.run_quantity_by_date, marts.QUANTITY_BY_DATE_SQL, 0, False),
    ("quantity_by_weekday", enrichment.run_quantity_by_weekday, marts.QUANTITY_BY_WEEKDAY_SQL, 1, True),
    ("quantity_by_month", enrichment.run_quantity_by_month, marts.QUANTITY_BY_MONTH_SQL, 0, False),
    ("rating_by_product", enrichment.run_rating_by_product, marts.RATING_BY_PRODUCT_SQL, 1, True),
]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_clean_transactions_matches_reference(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = spark_rows(enrichment.run_clean_transactions(spark, data))
    assert_same_multiset(got, duck_rows(duck(data), CLEAN_TRANSACTIONS_SQL))


@pytest.mark.parametrize("name,job,sql,sort_col,desc", MARTS)
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_mart_matches_reference(spark, request, folder, name, job, sql, sort_col, desc):
    data = request.getfixturevalue(folder)
    got = spark_rows(job(spark, data))
    assert_sorted(got, sort_col, desc)
    assert_same_multiset(got, duck_rows(duck(data), sql))


def test_join_matches_reference(spark, sf01):
    got = spark_rows(enrichment.run_enrich_transactions_batch(spark, sf01))
    assert_same_multiset(got, duck_rows(duck(sf01), enrich.ENRICH_TRANSACTIONS_BATCH_SQL))


def test_left_join_matches_reference(spark, odd_dir):
    got = spark_rows(enrichment.run_join_customer_reviews_left(spark, odd_dir))
    assert_same_multiset(got, duck_rows(duck(odd_dir), enrich.JOIN_CUSTOMER_REVIEWS_LEFT_SQL))


def test_refresh_marts_matches_reference_and_totals_agree(spark, sf01):
    got = spark_rows(enrichment.run_refresh_marts(spark, sf01))
    assert_same_multiset(got, duck_rows(duck(sf01), marts.REFRESH_MARTS_SQL))
    totals = {r[2] for r in got if r[0] != "rating_by_product"}
    assert len(totals) == 1


def test_marts_keep_schema_on_empty_range(spark, sf001):
    joined = enrichment.joined_rows(spark, sf001)
    mart = marts.quantity_by_country(joined, "1990-01-01", "1990-12-31")
    assert mart.count() == 0
    assert [f.dataType.simpleString() for f in mart.schema] == ["string", "bigint"]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_weighted_parts_equal_joined_rows(spark, request, folder):
    data = request.getfixturevalue(folder)
    joined = enrichment.joined_rows(spark, data)
    days, products = marts.mart_grain(joined)
    lines, reviews = enrichment.clean_lines(spark, data), enrichment.static_reviews(spark, data)
    assert_same_multiset(spark_rows(marts.fanout_days(lines, reviews)), spark_rows(days))
    assert_same_multiset(spark_rows(marts.fanout_products(lines, reviews)), spark_rows(products))


def test_marts_from_stored_joined_table_equal_marts_from_sources(spark, sf01, tmp_path):
    stored = str(tmp_path / "joined")
    enrichment.run_enrich_transactions_batch(spark, sf01, out=stored)
    from_table = spark_rows(enrichment.run_refresh_marts(spark, sf01, joined_path=stored,
                                                         out=str(tmp_path / "a")))
    from_sources = spark_rows(enrichment.run_refresh_marts(spark, sf01, out=str(tmp_path / "b")))
    assert_same_multiset(from_table, from_sources)
    for name in marts.MART_NAMES:
        assert_same_multiset(spark_rows(spark.read.parquet(str(tmp_path / "a" / name))),
                             spark_rows(spark.read.parquet(str(tmp_path / "b" / name))))


def test_one_pass_parts_equal_separate_parts(spark, odd_dir):
    lines, reviews = enrichment.clean_lines(spark, odd_dir), enrichment.static_reviews(spark, odd_dir)
    days, products = marts.split_parts(marts.fanout_parts(lines, reviews))
    assert_same_multiset(spark_rows(days), spark_rows(marts.fanout_days(lines, reviews)))
    assert_same_multiset(spark_rows(products), spark_rows(marts.fanout_products(lines, reviews)))
