"""Dashboard figures that combine the rating mart with true product sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators.marts import in_date_range

ALERT_BELOW = 3.5


def low_rating_alert(rating_mart: DataFrame, threshold: float = ALERT_BELOW) -> DataFrame:
    """Rating-mart rows whose rounded mean is strictly below ``threshold``."""
    return rating_mart.where(F.col("avg_rating") < F.lit(threshold))


def review_counts_by_description(joined: DataFrame, start: str = DEFAULT_START,
                                 end: str = DEFAULT_END) -> DataFrame:
    """Non-null ratings per Description over in-range joined rows, with no minimum."""
    rows = in_date_range(joined, start, end)
    return (rows.groupBy("Description").agg(F.count("rating").alias("review_count"))
            .where(F.col("review_count") > 0))


def review_sales_correlation(review_counts: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Pearson correlation across products of review count and total sales (one row).

    NULL, with no error, for fewer than two products or a constant measure.
    """
    pairs = (review_counts.where(F.col("Description").isNotNull())
             .join(product_sales.where(F.col("total_sales").isNotNull()), "Description"))
    a = F.col("review_count").cast("double")
    b = F.col("total_sales")
    return pairs.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("correlation"),
    )


def sentiment_vs_sales(rating_mart: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Products and total sales per Good/Bad rating label."""
    return (rating_mart.join(product_sales, "Description")
            .groupBy("rating_category").agg(
                F.count(F.lit(1)).alias("n_products"),
                F.sum("total_sales").alias("total_sales")))


def churn_risk_products(alerts: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Alerted low-rated products with their total sales, biggest sellers first.

    Lines without a Description are one product too, so null pairs with null.
    """
    same = F.col("alert.Description").eqNullSafe(F.col("sales.Description"))
    return (alerts.alias("alert").join(product_sales.alias("sales"), same, "left")
            .select("alert.Description", "avg_rating", "total_sales")
            .orderBy(F.desc_nulls_last("total_sales")))



# Reference SQL (DuckDB) for the rating-and-sales figures.
def _insights_sql(select: str) -> str:
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    from giftmart.operators.marts import JOINED_CTE, JOINED_IN_RANGE_CTE, RATING_MART_CTE
    from giftmart.operators.sales import LINES_IN_RANGE_CTE, PRODUCT_SALES_CTE, VALUED_CTE
    return with_ctes(CLEAN_CTE, JOINED_CTE, JOINED_IN_RANGE_CTE, RATING_MART_CTE,
                     VALUED_CTE, LINES_IN_RANGE_CTE, PRODUCT_SALES_CTE) + select


REVIEW_SALES_CORRELATION_SQL = _insights_sql("""
SELECT count(*) AS n_products,
       covar_samp(a, b) / NULLIF(stddev_samp(a) * stddev_samp(b), 0) AS correlation
FROM (
  SELECT CAST(c.review_count AS DOUBLE) AS a, s.total_sales AS b
  FROM (SELECT Description, count(rating) AS review_count FROM joined_in_range
        GROUP BY Description HAVING count(rating) > 0) AS c
  JOIN product_sales s ON c.Description = s.Description
  WHERE s.total_sales IS NOT NULL
) AS pairs
""")

LOW_RATING_ALERT_SQL = _insights_sql("""
SELECT * FROM rating_mart WHERE avg_rating < 3.5
""")

SENTIMENT_VS_SALES_SQL = _insights_sql("""
SELECT m.rating_category, count(*) AS n_products, sum(s.total_sales) AS total_sales
FROM rating_mart m JOIN product_sales s ON m.Description = s.Description
GROUP BY m.rating_category
""")

CHURN_RISK_PRODUCTS_SQL = _insights_sql("""
SELECT m.Description, m.avg_rating, s.total_sales
FROM rating_mart m LEFT JOIN product_sales s ON m.Description IS NOT DISTINCT FROM s.Description
WHERE m.avg_rating < 3.5
ORDER BY s.total_sales DESC NULLS LAST
""")
