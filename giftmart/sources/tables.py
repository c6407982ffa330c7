"""Readers for the shop's tables in a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lake_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Latest snapshot of a lake table; ``fmt`` is ``parquet`` or ``delta`` where installed."""
    return spark.read.format(fmt).load(path)


def read_if_any(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A lake table, or no rows where none has been written yet. Any other fault is raised."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":  # a folder without files has no schema of its own
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "DELTA_TABLE_NOT_FOUND"):
            raise
        return spark.createDataFrame([], schema)


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported invoice lines: eight text fields as the CSV reader yields them."""
    return spark.read.parquet(table_path(data_dir, "invoice_lines"))


def read_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external review file (typed): the static side of the customer join."""
    return spark.read.parquet(table_path(data_dir, "product_reviews"))


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dump of the message log in the message-source layout."""
    return spark.read.parquet(table_path(data_dir, "topic_records"))


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the review JSON-lines file with their line numbers."""
    return spark.read.parquet(table_path(data_dir, "review_feed"))
