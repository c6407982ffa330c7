"""A text counts as JSON exactly if Python's reader takes it, whatever follows the first value."""

import json

import pytest

from giftmart.functions.payloads import is_json, transaction_fields_from_payload
from giftmart.operators.quality import decode_transaction_messages, transaction_quality_report
from giftmart.operators.sales import quantity_rollup_country_month
from giftmart.schemas import CLEAN_TRANSACTION, RAW_TRANSACTION

# Made-up payloads: trailing text, two values, repeated keys, single quotes, cut-off text.
TEXTS = ['{"InvoiceNo":"1"}', '{"InvoiceNo":"1"} oops', '{"InvoiceNo":"1"}{"InvoiceNo":"2"}',
         '{"InvoiceNo":"1"},{"InvoiceNo":"2"}', '{"InvoiceNo":"1","InvoiceNo":"2"}', "{'InvoiceNo':'1'}",
         '{"InvoiceNo":"1"', '{"InvoiceNo":"1"}]', ' {"InvoiceNo":"1"}\n', "null", "5", "[]", '""', "", " ",
         '{"InvoiceNo":"1"}],"w":[{"b":2}', '{"InvoiceNo":"1"}]],"w":[[{"b":2}', '{"InvoiceNo":"1"}]},{"v":[{"b":2}',
         '{"InvoiceNo":"1"}],[{"InvoiceNo":"2"}', '{"InvoiceNo":"a]b","c":[[1]]}', '{"InvoiceNo":"1","Quantity":01}']


def parsed(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def test_agrees_with_python_reader(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    rows = df.select("value", is_json(df.value).alias("valid"), *transaction_fields_from_payload("value")).collect()
    for row in rows:
        valid, value = parsed(row["value"])
        assert row["valid"] == valid, row["value"]
        assert row["InvoiceNo"] == (value["InvoiceNo"] if isinstance(value, dict) else None), row["value"]


NUMBERS = ["2.10", "1e2", "-0", "6", "100123.0", "12345678901234567890.50", "0.000"]


def test_empty_tables_keep_their_fixed_rows(spark):
    report = transaction_quality_report(spark.createDataFrame([], RAW_TRANSACTION)).collect()
    assert len(report) == 8 and all(r["n_rows"] == 0 for r in report)
    total = quantity_rollup_country_month(spark.createDataFrame([], CLEAN_TRANSACTION)).collect()
    assert [tuple(r) for r in total] == [(2, None, None, None, None)]
