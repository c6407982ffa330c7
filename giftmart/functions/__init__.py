"""Column expressions: number, date and JSON readers, all native Spark (no Python UDFs)."""

from giftmart.functions.cleaning import (
    clean_transactions, number_text, parse_invoice_date, read_number, safe_double, safe_int,
    unreadable_date, unreadable_price, unreadable_quantity,
)
from giftmart.functions.money import line_value, sales_sum
from giftmart.functions.payloads import (
    decode_review_payload, decode_transaction_payload, transaction_fields_from_payload,
)

__all__ = [
    "clean_transactions", "number_text", "parse_invoice_date", "read_number", "safe_double",
    "safe_int", "unreadable_date", "unreadable_price", "unreadable_quantity", "line_value",
    "sales_sum", "decode_review_payload", "decode_transaction_payload",
    "transaction_fields_from_payload",
]
