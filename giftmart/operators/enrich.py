"""The customer join: invoice lines paired with the reviews their customer wrote.

Matching is exact text equality of ``CustomerID`` with the reviewer id written
as plain decimal digits. Nothing is normalised: ``' 100123'`` and ``'100123.0'``
never match, NULL matches nothing. The join fans out: a line whose customer
wrote ``n`` reviews appears ``n`` times, so repeated lines or reviews multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftmart.operators.skew import skew_safe_join


def review_key(reviews: DataFrame) -> Column:
    """The reviewer id as the text it is matched on."""
    return reviews["user_id"].cast("string")


def join_customer_reviews(lines: DataFrame, reviews: DataFrame, how: str = "inner",
                          **skew_options) -> DataFrame:
    """Pair clean lines with their customer's reviews (``inner``) or keep unmatched lines (``left``).

    Columns: the line's columns, then the review's columns, values unchanged.
    Hot customers are split across tasks (see ``skew_safe_join``).
    """
    return skew_safe_join(lines, reviews, F.col("CustomerID"), review_key(reviews), how,
                          **skew_options)


def reviews_per_customer(reviews: DataFrame) -> DataFrame:
    """Number of reviews per matchable reviewer id (``CustomerID``, ``n_reviews``)."""
    return (reviews.select(review_key(reviews).alias("CustomerID"))
            .where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n_reviews")))


def _enrich_sql() -> str:
    from giftmart.functions.cleaning import CLEAN_TRANSACTIONS_SQL
    return f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})\n"


# Reference SQL (DuckDB) for the inner and left customer joins.
ENRICH_TRANSACTIONS_BATCH_SQL = _enrich_sql() + """
SELECT c.*, r.* FROM clean c JOIN product_reviews r ON c.CustomerID = CAST(r.user_id AS VARCHAR)
"""

JOIN_CUSTOMER_REVIEWS_LEFT_SQL = _enrich_sql() + """
SELECT c.*, r.* FROM clean c LEFT JOIN product_reviews r ON c.CustomerID = CAST(r.user_id AS VARCHAR)
"""
