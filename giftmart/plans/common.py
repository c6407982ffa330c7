"""Inputs shared by the jobs, and the write-then-read-back step of table-producing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from giftmart.functions.cleaning import clean_transactions
from giftmart.operators.enrich import join_customer_reviews
from giftmart.session import run_dir
from giftmart.sinks.writers import write_table
from giftmart.sources.joined import read_joined
from giftmart.sources.tables import read_invoice_lines, read_product_reviews, read_lake_table


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported invoice lines, typed."""
    return clean_transactions(read_invoice_lines(spark, data_dir))


def static_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external review file: the static side of the customer join."""
    return read_product_reviews(spark, data_dir)


def joined_rows(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Joined invoice-review rows: the stored joined table if given, else derived from sources."""
    if joined_path:
        return read_joined(spark, joined_path, fmt, by_month=True)
    return join_customer_reviews(clean_lines(spark, data_dir), static_reviews(spark, data_dir))


def target(spark: SparkSession, name: str, out: str | None) -> str:
    """``out`` if given, else a new run folder under the shared folder."""
    return out or run_dir(spark, name)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, order_by: list[Column] | None = None,
                     fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as read back through its format."""
    write_table(df, path, mode="overwrite", fmt=fmt, partition_by=partition_by)
    back = read_lake_table(spark, path, fmt)
    return back.orderBy(*order_by) if order_by else back
