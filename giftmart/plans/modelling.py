"""Jobs for basket analysis and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftmart.operators import baskets, models
from giftmart.plans.common import clean_lines, static_reviews, target
from giftmart.sources.tables import read_invoice_lines, read_product_reviews


def run_product_affinity_pairs(spark: SparkSession, data_dir: str,
                               min_support: float = 0.01) -> DataFrame:
    """Stock-code pairs bought together on at least min_support of the baskets."""
    return baskets.product_affinity_pairs(read_invoice_lines(spark, data_dir), min_support)


def run_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Every stock-code set bought together on at least min_support of the baskets."""
    return baskets.frequent_itemsets(read_invoice_lines(spark, data_dir), min_support)


def run_review_sentiment_classifier(spark: SparkSession, data_dir: str,
                                    out: str | None = None) -> DataFrame:
    """Train on reviews before mid-2011, save the model, report held-out accuracy."""
    examples = models.checkpointed_examples(read_product_reviews(spark, data_dir))
    model = models.train_sentiment(examples)
    model.write().overwrite().save(target(spark, "sentiment_model", out))
    return models.sentiment_report(model, examples)


def run_customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """K-means customer segments by recency, frequency, money and review behaviour."""
    return models.customer_segments(clean_lines(spark, data_dir), static_reviews(spark, data_dir), k)


def run_customer_churn_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Churn probability per customer, with the held-out AUC of the model as a column."""
    examples = models.churn_examples(clean_lines(spark, data_dir), static_reviews(spark, data_dir))
    model, scored, auc = models.churn_model(examples)
    model.write().overwrite().save(target(spark, "churn_model", out))
    return models.churn_scores(scored).withColumn("test_auc", F.lit(auc))


def run_product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units per stock code, with the model's hold-out error."""
    return models.forecast_demand(clean_lines(spark, data_dir), static_reviews(spark, data_dir))
