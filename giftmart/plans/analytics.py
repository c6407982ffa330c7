"""Batch analytics jobs over the shop's tables: sales, reviews, quality and the join's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators import history, insights, loyalty, quality, review_text, reviews as R, sales
from pyspark.sql import functions as F

from giftmart.operators.marts import fanout_products, finish_rating_mart
from giftmart.plans.common import clean_lines, static_reviews, target, write_and_reload
from giftmart.sources.tables import (
    read_invoice_lines, read_product_reviews, read_review_feed, read_topic_records,
)


# Sales over clean lines -------------------------------------------------------------

def run_top_products_by_sales(spark: SparkSession, data_dir: str, k: int = 10,
                              start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The k descriptions with the largest total sales over clean in-range lines."""
    return sales.top_products_by_sales(clean_lines(spark, data_dir), k, start, end)


def run_sales_by_country(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Lines, invoices, units and sales per country, without the review fan-out."""
    return sales.sales_by_country(clean_lines(spark, data_dir), start, end)


def run_revenue_by_month(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Monthly sales, units, invoices and distinct buying customers."""
    return sales.revenue_by_month(clean_lines(spark, data_dir), start, end)


def run_top_products_per_country(spark: SparkSession, data_dir: str, k: int = 5,
                                 start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per country, the k stock codes with the most net units."""
    return sales.top_products_per_country(clean_lines(spark, data_dir), k, start, end)


def run_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice: lines, units, value, earliest date, cancellation flag."""
    return sales.invoice_summary(clean_lines(spark, data_dir))


def run_customer_rfm(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return sales.customer_rfm(clean_lines(spark, data_dir), start, end)


def run_top_customers_by_sales(spark: SparkSession, data_dir: str, k: int = 20,
                               start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The k customers with the largest total sales, ranked."""
    return sales.top_customers_by_sales(clean_lines(spark, data_dir), k, start, end)


def run_cancellation_rate_by_product(spark: SparkSession, data_dir: str,
                                     start: str = DEFAULT_START,
                                     end: str = DEFAULT_END) -> DataFrame:
    """Units sold, units cancelled and their ratio per stock code."""
    return sales.cancellation_rate_by_product(clean_lines(spark, data_dir), start, end)


def run_quantity_rollup_country_month(spark: SparkSession, data_dir: str,
                                      start: str = DEFAULT_START,
                                      end: str = DEFAULT_END) -> DataFrame:
    """Units and sales by country and month with subtotals and a grand total."""
    return sales.quantity_rollup_country_month(clean_lines(spark, data_dir), start, end)


def run_daily_sales_rolling(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Daily sales for every calendar day with a trailing seven-day total."""
    return sales.daily_sales_rolling(clean_lines(spark, data_dir), start, end)


def run_cohort_retention(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    return sales.cohort_retention(clean_lines(spark, data_dir), start, end)


def run_approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line counts and estimated distinct buyers per country."""
    return sales.approx_distinct_customers_by_country(clean_lines(spark, data_dir))


def run_approx_quantity_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line counts and estimated median and 90th percentile quantity per country."""
    return sales.approx_quantity_quantiles_by_country(clean_lines(spark, data_dir))


# Ratings joined to sales ------------------------------------------------------------

def _rating_parts(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Per description: rating sum and count over the in-range joined rows."""
    return fanout_products(clean_lines(spark, data_dir), static_reviews(spark, data_dir), start, end)


def _rating_mart(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return finish_rating_mart(_rating_parts(spark, data_dir, start, end))


def _product_sales(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return sales.sales_by_description(clean_lines(spark, data_dir), start, end)


def run_review_sales_correlation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                                 end: str = DEFAULT_END) -> DataFrame:
    """Correlation across products of rating count and total sales."""
    counts = (_rating_parts(spark, data_dir, start, end).where(F.col("review_count") > 0)
              .select("Description", "review_count"))
    return insights.review_sales_correlation(counts, _product_sales(spark, data_dir, start, end))


def run_low_rating_alert(spark: SparkSession, data_dir: str, threshold: float = insights.ALERT_BELOW,
                         start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Rating-mart products whose mean rating is below the alert threshold."""
    return insights.low_rating_alert(_rating_mart(spark, data_dir, start, end), threshold)


def run_sentiment_vs_sales(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Products and total sales per Good/Bad rating label."""
    return insights.sentiment_vs_sales(_rating_mart(spark, data_dir, start, end),
                                       _product_sales(spark, data_dir, start, end))


def run_churn_risk_products(spark: SparkSession, data_dir: str,
                            threshold: float = insights.ALERT_BELOW,
                            start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Alerted low-rated products with their total sales, biggest sellers first."""
    alerts = insights.low_rating_alert(_rating_mart(spark, data_dir, start, end), threshold)
    return insights.churn_risk_products(alerts, _product_sales(spark, data_dir, start, end))


# Reviews ----------------------------------------------------------------------------

def run_rating_by_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts, mean rating, verified share and helpful votes per reviewed product."""
    return R.rating_by_asin(read_product_reviews(spark, data_dir))


def run_rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per UTC month of review time."""
    return R.rating_trend_by_month(read_product_reviews(spark, data_dir))


def run_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external review file without exact repeated rows."""
    return R.dedupe_reviews(read_product_reviews(spark, data_dir))


def run_parse_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows, one per line of the review feed."""
    return R.parse_review_feed(read_review_feed(spark, data_dir))


def run_validate_review_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write valid feed lines onward and bad lines to a quarantine table; return the quarantine."""
    feed = read_review_feed(spark, data_dir)
    base = target(spark, "review_feed_checked", out)
    write_and_reload(spark, R.valid_feed_lines(feed), f"{base}/valid")
    return write_and_reload(spark, R.validate_review_feed(feed), f"{base}/quarantine")


# Quality and the join's shape ---------------------------------------------------------

def run_quarantine_bad_transactions(spark: SparkSession, data_dir: str,
                                    out: str | None = None) -> DataFrame:
    """Write and return the invoice lines whose quantity, price or date cannot be read."""
    bad = quality.quarantine_bad_transactions(read_invoice_lines(spark, data_dir))
    return write_and_reload(spark, bad, target(spark, "transaction_quarantine", out))


def run_transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, unreadable and distinct values per invoice-line column."""
    return quality.transaction_quality_report(read_invoice_lines(spark, data_dir))


def run_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw invoice lines with how often each appeared."""
    return quality.dedupe_transactions(read_invoice_lines(spark, data_dir))


def run_dedupe_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction payloads with their earliest position and copy count."""
    return quality.dedupe_topic_messages(read_topic_records(spark, data_dir))


def run_decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text fields of every transaction message, keyed by partition and offset."""
    return quality.decode_transaction_messages(read_topic_records(spark, data_dir))


def run_late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages per number of days between invoice and arrival."""
    return quality.late_message_report(read_topic_records(spark, data_dir))


def run_customer_key_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that miss the review join only because of their formatting."""
    return quality.customer_key_anomalies(read_invoice_lines(spark, data_dir),
                                          static_reviews(spark, data_dir))


def run_product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under more than one description text."""
    return quality.product_description_variants(read_invoice_lines(spark, data_dir))


def run_review_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, buying customers and the share the review join reaches."""
    return quality.review_coverage_by_country(clean_lines(spark, data_dir),
                                              static_reviews(spark, data_dir))


def run_join_fanout_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched customer, lines, reviews and joined rows of the customer join."""
    return quality.join_fanout_by_customer(clean_lines(spark, data_dir),
                                           static_reviews(spark, data_dir))


# What customers do next, and what they write ------------------------------------------

def run_match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled line with the sale it reverses, and the days between."""
    return loyalty.match_cancellations(clean_lines(spark, data_dir))


def run_repeat_purchase_rate(spark: SparkSession, data_dir: str, within_days: int = loyalty.WITHIN_DAYS) -> DataFrame:
    """Per stock code, the share of buyers who bought it again soon."""
    return loyalty.repeat_purchase_rate(clean_lines(spark, data_dir), within_days)


def run_repurchase_after_review(spark: SparkSession, data_dir: str,
                                within_days: int = loyalty.WITHIN_DAYS) -> DataFrame:
    """Per star rating, the share of reviewing customers who buy again soon."""
    return loyalty.repurchase_after_review(clean_lines(spark, data_dir), static_reviews(spark, data_dir), within_days)


def run_customer_month_features(spark: SparkSession, data_dir: str,
                                within_days: int = loyalty.WITHIN_DAYS) -> DataFrame:
    """What was known of each customer at every month's end, and whether they bought again."""
    return history.customer_month_features(clean_lines(spark, data_dir), static_reviews(spark, data_dir), within_days)


def run_review_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews with markup, emoji or very short text per month."""
    return review_text.review_text_quality(R.parse_review_feed(read_review_feed(spark, data_dir)))


def run_low_rating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words by how strongly they go with low-rated reviews."""
    return review_text.low_rating_words(static_reviews(spark, data_dir))
