"""Batch writers.

Lake tables are addressed by path; the format is a parameter (``parquet`` by
default, ``delta`` where its package is installed). A Parquet overwrite is not
atomic the way a Delta overwrite is: readers may briefly see a missing table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> None:
    """Write ``df`` as a lake table at ``path`` (``overwrite`` replaces, ``append`` adds)."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: Kafka where a broker exists, else a folder of JSON-lines files."""

    folder: str | None = None
    kafka_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def publish_messages(messages: DataFrame, sink: TopicSink, topic: str) -> None:
    """Publish one unkeyed message per row of a ``value`` string column."""
    values = messages.select("value")
    if sink.kafka_servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", sink.kafka_servers)
         .option("topic", topic)
         .options(**sink.options)
         .save())
        return
    # One text file set per topic; each line is one message value.
    values.write.mode("append").options(**sink.options).text(f"{sink.folder.rstrip('/')}/{topic}")


def read_published(spark: SparkSession, sink: TopicSink, topic: str) -> DataFrame:
    """Messages published to a folder sink, as a ``value`` string column."""
    return spark.read.text(f"{sink.folder.rstrip('/')}/{topic}")


def save_catalog_table(df: DataFrame, name: str, location: str | None = None,
                       partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Save ``df`` as a catalogue table queryable by name, replacing an earlier one."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "overwrite", max_connections: int = 8,
                batch_size: int = 10000) -> None:
    """Replace (or append to) a database table over JDBC.

    Tasks write in parallel, at most ``max_connections`` at a time, so a large
    export does not open one connection per Spark partition.
    """
    props = {"numPartitions": str(max_connections), "batchsize": str(batch_size), **properties}
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A database table over JDBC."""
    return spark.read.jdbc(url=url, table=table, properties=properties)
