"""The skew-safe join equals a plain join, also when hot keys are split."""

import pytest
from pyspark.sql import functions as F

from giftmart.operators import skew
from giftmart.operators.skew import key_grids, skew_safe_join


def _sides(spark):
    # Made-up rows: key 'h' is hot on the left, key 'r' is hot on the right,
    # plus NULL and blank keys and keys present on one side only.
    left = ([("h", i) for i in range(300)] + [("r", i) for i in range(5)]
            + [("c", 1), ("c", 1), (None, 2), ("", 3), ("x", 4)])
    right = ([("h", j) for j in range(3)] + [("r", j) for j in range(200)]
             + [("c", 9), (None, 8), ("", 7), ("y", 6)])
    return (spark.createDataFrame(left, "lk string, lv int"),
            spark.createDataFrame(right, "rk string, rv int"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how):
    left, right = _sides(spark)
    got = skew_safe_join(left, right, F.col("lk"), F.col("rk"), how,
                         pairs_per_task=20)
    want = left.join(right, left.lk == right.rk, how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hot_keys_are_split(spark):
    # Made-up rows: 'h' makes 900 pairs, 'r' 1,000, and 'both' 2,500 from 50 rows on either side.
    left, right = _sides(spark)
    left = left.union(spark.createDataFrame([("both", i) for i in range(50)], left.schema))
    right = right.union(spark.createDataFrame([("both", i) for i in range(50)], right.schema))
    grids = {r[0]: (r[1], r[2]) for r in key_grids(left, right, F.col("lk"), F.col("rk"), 100).collect()}
    assert set(grids) == {"h", "r", "both"}
    assert grids["both"] == (5, 5)
    assert grids["h"][0] > grids["h"][1] and grids["r"][0] < grids["r"][1]
    joined = skew_safe_join(left, right, F.col("lk"), F.col("rk"), pairs_per_task=100)
    assert joined.where("lk = 'both'").distinct().count() == 2500 == joined.where("lk = 'both'").count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_customer_join_with_split_hot_customers_equals_plain_join(spark, odd_dir, how):
    from giftmart.operators.enrich import join_customer_reviews
    from giftmart.plans.common import clean_lines, static_reviews
    from tests.helpers import assert_same_multiset, spark_rows
    lines, reviews = clean_lines(spark, odd_dir), static_reviews(spark, odd_dir)
    grids = key_grids(lines, reviews, F.col("CustomerID"), reviews.user_id.cast("string"), 300)
    assert grids.count() > 5
    split = join_customer_reviews(lines, reviews, how, pairs_per_task=300)
    plain = lines.join(reviews, lines.CustomerID == reviews.user_id.cast("string"), how)
    cols = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID", "rating", "asin",
            "user_id", "timestamp"]
    assert_same_multiset(spark_rows(split.select(cols)), spark_rows(plain.select(cols)))


def test_equal_rows_of_a_hot_key_are_split(spark):
    left = spark.createDataFrame([("h", 1)] * 1000, "lk string, lv int").repartition(8)  # made-up equal lines
    right = spark.createDataFrame([("h", 1)] * 10, "rk string, rv int")
    grids = key_grids(left, right, F.col("lk"), F.col("rk"), 100)
    own, other = (skew._ROWS, skew._ROW), (skew._COLUMNS, skew._COLUMN)
    dealt = skew._dealt(left, F.col("lk"), grids, own, other).groupBy(skew._ROW).count().collect()
    assert len(dealt) >= 5 and max(r["count"] for r in dealt) < 600 * grids.first()[skew._COLUMNS]
    assert skew_safe_join(left, right, F.col("lk"), F.col("rk"), pairs_per_task=100).count() == 10_000
