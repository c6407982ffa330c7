"""Readers: the shop's tables, raw export files and the message log."""
from giftmart.sources.tables import (
    read_invoice_lines, read_lake_table, read_product_reviews, read_review_feed,
    read_topic_records, table_path,
)

__all__ = [
     "read_invoice_lines", "read_lake_table",
    "read_product_reviews", "read_review_feed", "read_topic_records", "table_path",
    
]
