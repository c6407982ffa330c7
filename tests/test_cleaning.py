"""Reading rules for numbers, dates and message payloads, case by case."""

import datetime as dt
import math

from giftmart.functions.cleaning import clean_transactions, safe_double, safe_int
from giftmart.functions.payloads import decode_review_payload, transaction_fields_from_payload
from giftmart.schemas import RAW_TRANSACTION

NUMBERS = [
    # text, quantity, price
    ("3.9", 3, 3.9), ("-3.9", -3, -3.9), ("12.5", 12, 12.5), (" 6 ", 6, 6.0), ("1e2", 100, 100.0),
    ("1_000", 1000, 1000.0), ("1__000", 0, 0.0), ("_1", 0, 0.0), ("", 0, 0.0), (None, 0, 0.0),
    ("n/a", 0, 0.0), ("abc", 0, 0.0), ("1,5", 0, 0.0), ("1d", 0, 0.0), ("2f", 0, 0.0),
    ("0x1p3", 0, 0.0), ("nan", 0, "nan"), ("inf", 0, math.inf), ("-Infinity", 0, -math.inf),
    ("3000000000", 0, 3e9), ("-2147483648", -2147483648, -2147483648.0),
    ("2147483647.9", 2147483647, 2147483647.9), ("5.", 5, 5.0), ("+.5", 0, 0.5), ("0.000", 0, 0.0),
    ("\t7\r", 7, 7.0),
]


def test_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select("t", safe_int("t").alias("q"), safe_double("t").alias("p")).collect()
    for row, (text, q, p) in zip(got, NUMBERS):
        assert row.q == q, text
        if p == "nan":
            assert math.isnan(row.p), text
        else:
            assert row.p == p, text


DATES = [
    ("12/1/2010 8:26", dt.date(2010, 12, 1)), ("12/1/2010 8:26:00", dt.date(2010, 12, 1)),
    (" 1/5/2011 13:05", dt.date(2011, 1, 5)), ("12/1/10 8:26", None), ("12/1/2010", None),
    ("2/30/2011 1:00", None), ("1/5/2011 25:00", None), ("", None), ("not a date", None),
    (None, None), ("02/03/2011 07:09 extra", dt.date(2011, 2, 3)),
]


def test_dates(spark):
    rows = [("1", "A", "D", "1", d, "1", "7", "UK") for d, _ in DATES]
    got = clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTION)).collect()
    assert [r.InvoiceDate for r in got] == [want for _, want in DATES]


def test_clean_keeps_text_and_every_row(spark):
    # Made-up lines, including a repeat and a short row with missing trailing fields.
    rows = [(" 1", "a ", "Mug, \"Red\"", "2", "12/1/2010 8:26", "1.5", " 7", "uk"),
            (" 1", "a ", "Mug, \"Red\"", "2", "12/1/2010 8:26", "1.5", " 7", "uk"),
            ("2", "B", None, "x", None, None, None, None)]
    got = clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTION)).collect()
    assert len(got) == 3
    assert (got[0].InvoiceNo, got[0].StockCode, got[0].Description, got[0].CustomerID) == (
        " 1", "a ", "Mug, \"Red\"", " 7")
    assert (got[2].Quantity, got[2].UnitPrice, got[2].InvoiceDate) == (0, 0.0, None)


PAYLOADS = [
    # Made-up transaction messages.
    (b'{"InvoiceNo": "1", "Quantity": 6, "UnitPrice": "2.1", "Channel": "web"}', ("1", "6", "2.1")),
    (b'{"InvoiceNo": "1", "quantity": "6"}', ("1", None, None)),
    (b'{"InvoiceNo": "1", "StockCode": "A", "Desc', (None, None, None)),
    (b"", (None, None, None)),
    (None, (None, None, None)),
    (b'{"InvoiceNo": null, "Quantity": " 6 "}', (None, " 6 ", None)),
]


def test_transaction_payloads(spark):
    df = spark.createDataFrame([(v,) for v, _ in PAYLOADS], "value binary")
    got = df.select(*transaction_fields_from_payload("value")).collect()
    assert [(r.InvoiceNo, r.Quantity, r.UnitPrice) for r in got] == [w for _, w in PAYLOADS]


def test_review_payload_types(spark):
    # Made-up review messages.
    msgs = ['{"rating": 4, "user_id": 100123, "images": [{"small_image_url": "a"}]}',
            '{"rating": "4.0", "user_id": 100123.0, "helpful_vote": 2}',
            '{"Rating": 5.0, "user_id": "100123", "verified_purchase": true}',
            '{"rating": "bad", "timestamp": 1600000000000, "extra": 1}',
            '   ']
    df = spark.createDataFrame([(m,) for m in msgs], "value string")
    got = df.select(decode_review_payload("value").alias("r")).select("r.*").collect()
    assert [r.rating for r in got] == [4.0, None, None, None, None]
    assert [r.user_id for r in got] == ["100123", "100123.0", "100123", None, None]
    assert got[0].images == '[{"small_image_url":"a"}]'
    assert got[1].helpful_vote == 2 and got[2].verified_purchase is True
    assert got[3].timestamp == 1600000000000
