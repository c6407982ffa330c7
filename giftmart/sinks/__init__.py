"""Writers: lake tables, the message log, catalogue tables and JDBC databases."""

from giftmart.sinks.writers import (
    TopicSink, export_jdbc, publish_messages, read_jdbc, save_catalog_table, write_table,
)

__all__ = [
    "TopicSink", "export_jdbc", "publish_messages", "read_jdbc", "save_catalog_table",
    "write_table",
]
