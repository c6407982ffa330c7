"""Customer history by month: features for churn models that hold nothing from after the month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.functions.money import line_value
from giftmart.operators.enrich import review_key
from giftmart.operators.reviews import review_millis, utc_date_of_millis
from giftmart.operators.sales import KNOWN_CUSTOMER_SQL, purchases


def customer_month_features(lines: DataFrame, reviews: DataFrame, within_days: int = 90,
                            start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """What was known of each customer at every month's end, and whether they bought again soon after.

    One row per customer and month from the first purchase to the month of ``end``, quiet months
    included. ``bought_again`` looks ``within_days`` ahead and is null where that passes ``end``.

    Lines and reviews become one row per customer and month before the running totals, so a
    customer's window never holds more rows than months.
    """
    last_day = F.lit(end).cast("date")

    def month(day: str) -> Column:
        return F.trunc(day, "month").alias("month")

    # An invoice counts in its first month only, should its lines be dated apart.
    invoices = (purchases(lines, start, end).groupBy("CustomerID", "InvoiceNo", month("InvoiceDate"))
                .agg(F.sum(line_value()).alias("sales"), F.min("InvoiceDate").alias("first_day"),
                     F.max("InvoiceDate").alias("last_day")))
    place = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month"))
    bought = (invoices.withColumn("new", (place == 1).cast("int")).groupBy("CustomerID", "month")
              .agg(F.sum("new").alias("invoices"), F.sum("sales").alias("sales"),
                   F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    written = (reviews.where(F.col("timestamp").isNotNull())
               .select(review_key(reviews).alias("CustomerID"), "rating",
                       utc_date_of_millis(review_millis()).alias("day"))
               .where(F.col("CustomerID").isNotNull() & (F.col("day") <= F.last_day(last_day)))
               .groupBy("CustomerID", month("day"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                    F.sum(F.col("rating").cast("double")).alias("stars")))
    quiet = (bought.groupBy("CustomerID").agg(F.min("month").alias("since"))
             .select("CustomerID", F.explode(F.sequence("since", F.trunc(last_day, "month"),
                                                        F.expr("interval 1 month"))).alias("month")))
    months = (quiet.join(bought, ["CustomerID", "month"], "left")
              .unionByName(written, allowMissingColumns=True)
              .groupBy("CustomerID", "month")
              .agg(*[F.max(name).alias(name) for name in
                     ("invoices", "sales", "first_day", "last_day", "reviews", "rated", "stars")]))
    by_month = Window.partitionBy("CustomerID").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    until = F.last_day("month")
    soon = F.coalesce(F.min("first_day").over(later) <= F.date_add(until, within_days), F.lit(False))
    return months.select(
        "CustomerID", F.date_format("month", "yyyy-MM").alias("month"),
        F.sum("invoices").over(so_far).alias("n_invoices"),
        F.sum("sales").over(so_far).cast("double").alias("total_sales"),
        F.datediff(until, F.max("last_day").over(so_far)).alias("days_since_purchase"),
        F.coalesce(F.sum("reviews").over(so_far), F.lit(0)).alias("n_reviews"),
        F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("avg_rating"),
        F.when(F.date_add(until, within_days) <= last_day, soon).alias("bought_again"),
    ).where(F.col("n_invoices").isNotNull())


# Reference SQL (DuckDB): every month's figures counted anew from the raw rows up to its end.
def _history_sql(select: str) -> str:
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    from giftmart.operators.sales import LINES_IN_RANGE_CTE, VALUED_CTE
    return with_ctes(CLEAN_CTE, VALUED_CTE, LINES_IN_RANGE_CTE) + select


CUSTOMER_MONTH_FEATURES_SQL = _history_sql(f"""
, bought AS (
  SELECT * FROM lines_in_range WHERE NOT starts_with(InvoiceNo, 'C') AND {KNOWN_CUSTOMER_SQL}
), written AS (
  SELECT CAST(user_id AS VARCHAR) AS CustomerID, CAST(rating AS DOUBLE) AS rating,
         CAST(epoch_ms(CASE WHEN timestamp < 100000000000 THEN timestamp * 1000 ELSE timestamp END) AS DATE) AS day
  FROM product_reviews WHERE timestamp IS NOT NULL
), ends AS (
  SELECT CustomerID, last_day(CAST(unnest(generate_series(date_trunc('month', min(InvoiceDate)),
                              DATE '2011-12-01', INTERVAL 1 MONTH)) AS DATE)) AS until
  FROM bought GROUP BY CustomerID
), sales AS (
  SELECT e.CustomerID, e.until, count(DISTINCT InvoiceNo) AS n_invoices,
         CAST(sum(line_value) AS DOUBLE) AS total_sales, max(InvoiceDate) AS latest
  FROM ends e JOIN bought b ON b.CustomerID = e.CustomerID AND b.InvoiceDate <= e.until GROUP BY ALL
), ratings AS (
  SELECT e.CustomerID, e.until, count(*) AS n_reviews, avg(rating) AS avg_rating
  FROM ends e JOIN written w ON w.CustomerID = e.CustomerID AND w.day <= e.until GROUP BY ALL
), again AS (
  SELECT DISTINCT e.CustomerID, e.until FROM ends e JOIN bought b
    ON b.CustomerID = e.CustomerID AND b.InvoiceDate > e.until AND b.InvoiceDate <= e.until + 90
)
SELECT s.CustomerID, strftime(s.until, '%Y-%m') AS month, n_invoices, total_sales,
       CAST(date_diff('day', latest, s.until) AS INTEGER) AS days_since_purchase,
       coalesce(n_reviews, 0) AS n_reviews, avg_rating,
       CASE WHEN s.until + 90 <= DATE '2011-12-31' THEN a.until IS NOT NULL END AS bought_again
FROM sales s LEFT JOIN ratings r ON r.CustomerID = s.CustomerID AND r.until = s.until
LEFT JOIN again a ON a.CustomerID = s.CustomerID AND a.until = s.until
""")
