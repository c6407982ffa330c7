"""The whole flow in one run: both export files through their topics into tables, the marts and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators.enrich import join_customer_reviews
from giftmart.operators.reviews import trimmed_line, valid_feed_lines, validate_review_feed
from giftmart.plans.common import target, write_and_reload
from giftmart.plans.enrichment import run_load_mart_tables
from giftmart.plans.exchange import publish_transactions
from giftmart.schemas import REVIEWS_TOPIC, TRANSACTIONS_TOPIC
from giftmart.session import run_dir
from giftmart.sinks.writers import TopicSink, publish_messages, read_published, write_table
from giftmart.sources.tables import read_invoice_lines, read_review_feed
from giftmart.streaming.ingest import clean_transaction_stream
from giftmart.streaming.reviews import typed_reviews


def store_joined(spark: SparkSession, sales: DataFrame, feed: DataFrame, folder: str) -> str:
    """Publish raw sales lines and review lines, store what the topics deliver, and join it; return the joined table's path.

    ``folder`` then holds the tables ``transactions``, ``reviews``, ``quarantine`` (review lines left
    out, each with its reason) and ``joined``, all replaced. Every run has topics of its own, so
    a repeated run doesn't read its messages twice.
    """
    sink = TopicSink(folder=run_dir(spark, "dashboard-topics"))
    write_table(validate_review_feed(feed), f"{folder}/quarantine")
    publish_transactions(sales, sink)
    # A message is one line; within valid JSON a raw line break is but space between values.
    one_line = F.regexp_replace(trimmed_line(), r"[\r\n]", " ")
    publish_messages(valid_feed_lines(feed).select(one_line.alias("value")), sink, REVIEWS_TOPIC)
    lines = write_and_reload(spark, clean_transaction_stream(read_published(spark, sink, TRANSACTIONS_TOPIC)),
                             f"{folder}/transactions")
    reviews = write_and_reload(spark, typed_reviews(read_published(spark, sink, REVIEWS_TOPIC)), f"{folder}/reviews")
    write_table(join_customer_reviews(lines, reviews), f"{folder}/joined")
    return f"{folder}/joined"


def run_load_files_to_dashboard(spark: SparkSession, data_dir: str, database: str = "dashboard", out: str | None = None,
                                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Take the sales and review files all the way to the dashboards' mart tables, and return those tables' rows."""
    folder = target(spark, "dashboard", out)
    joined = store_joined(spark, read_invoice_lines(spark, data_dir), read_review_feed(spark, data_dir), folder)
    return run_load_mart_tables(spark, data_dir, database, joined, f"{folder}/marts", start, end)
