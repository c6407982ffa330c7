"""Schemas of the shop's records, on the wire and after cleaning."""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

# The eight fields of an exported invoice line, in file order.
TRANSACTION_FIELDS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

RAW_TRANSACTION = StructType([StructField(f, StringType()) for f in TRANSACTION_FIELDS])

CLEAN_TRANSACTION = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", DateType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", StringType()),
    StructField("Country", StringType()),
])

IMAGE = StructType([
    StructField("small_image_url", StringType()),
    StructField("medium_image_url", StringType()),
    StructField("large_image_url", StringType()),
    StructField("attachment_type", StringType()),
])

REVIEW_FIELDS = [
    "rating", "title", "text", "images", "asin", "parent_asin",
    "user_id", "timestamp", "helpful_vote", "verified_purchase",
]


def _review_schema(images_type, user_id_type) -> StructType:
    return StructType([
        StructField("rating", FloatType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", images_type),
        StructField("asin", StringType()),
        StructField("parent_asin", StringType()),
        StructField("user_id", user_id_type),
        StructField("timestamp", LongType()),
        StructField("helpful_vote", LongType()),
        StructField("verified_purchase", BooleanType()),
    ])


# The external review file as stored: typed images and numeric reviewer ids.
STATIC_REVIEW = _review_schema(ArrayType(IMAGE), LongType())
# A review message parsed as the streaming ingest does: images kept as JSON text.
STREAMED_REVIEW = _review_schema(StringType(), StringType())
# A review line of the JSON-lines feed: typed images, reviewer id as text.
FEED_REVIEW = _review_schema(ArrayType(IMAGE), StringType())

# Columns a message-log source delivers (the Kafka source layout).
TOPIC_RECORD = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

REVIEW_FEED_LINE = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TRANSACTIONS_TOPIC = "shop.transactions"
REVIEWS_TOPIC = "shop.reviews"
