"""Data-quality checks on invoice lines, messages and the customer join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftmart.functions.cleaning import (
    clean_transactions, parse_invoice_date, unreadable_date, unreadable_price,
    unreadable_quantity,
)
from giftmart.functions.payloads import transaction_fields_from_payload
from giftmart.operators.enrich import reviews_per_customer
from giftmart.operators.reviews import utc_date_of_millis
from giftmart.operators.sales import known_customer
from giftmart.schemas import TRANSACTION_FIELDS, TRANSACTIONS_TOPIC

_BLANK = r"^\s*$"

# Fields with a reading rule, and the test for "the fallback applies".
READ_RULES = {
    "Quantity": unreadable_quantity,
    "UnitPrice": unreadable_price,
    "InvoiceDate": unreadable_date,
}


def quarantine_bad_transactions(raw: DataFrame) -> DataFrame:
    """One row per raw line and field whose quantity, price or date cannot be read."""
    faults = F.array(*[
        F.when(rule(F.col(name)), F.struct(F.lit(name).alias("field"), F.col(name).alias("raw")))
        for name, rule in READ_RULES.items()
    ])
    return (raw.select("InvoiceNo", "StockCode", F.explode(F.array_compact(faults)).alias("f"))
            .select("InvoiceNo", "StockCode", "f.field", "f.raw"))


def transaction_quality_report(raw: DataFrame) -> DataFrame:
    """Rows, nulls, blanks, unreadable values and distinct values per column.

    Cells are first counted per (column, value), which map-side combining keeps
    small however skewed a value is; readability is then tested once per
    distinct value, and the per-column totals are taken from those counts.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
                      for name in TRANSACTION_FIELDS])
    per_value = (raw.select(F.explode(cells).alias("c")).select("c.*")
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    unreadable = F.lit(False)
    for name, rule in READ_RULES.items():
        unreadable = F.when(F.col("column_name") == name, rule(F.col("value"))).otherwise(unreadable)
    is_null = F.col("value").isNull()
    is_blank = F.col("value").rlike(_BLANK)
    report = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_blank, F.col("n")).otherwise(0)).alias("n_blank"),
        F.sum(F.when(~is_null & ~is_blank & unreadable, F.col("n")).otherwise(0))
        .alias("n_unreadable"),
        F.count("value").alias("n_distinct"),
    )
    # An empty table has its eight rows too, all of them 0.
    names = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TRANSACTION_FIELDS))).alias("column_name"))
    return names.join(report, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("n_rows", "n_null", "n_blank", "n_unreadable", "n_distinct")])


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line (all eight fields, NULLs equal) with its copy count."""
    return raw.groupBy(*TRANSACTION_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def transaction_messages(records: DataFrame) -> DataFrame:
    """Messages of the transactions topic."""
    return records.where(F.col("topic") == TRANSACTIONS_TOPIC)


def decode_transaction_messages(records: DataFrame) -> DataFrame:
    """Raw text fields of each transaction message, keyed by (partition, offset)."""
    return transaction_messages(records).select(
        "partition", "offset", *transaction_fields_from_payload("value"))


def clean_transaction_messages(records: DataFrame) -> DataFrame:
    """Transaction messages decoded and cleaned; a bad message is a row of NULLs with 0 / 0.0."""
    return clean_transactions(transaction_messages(records).select(
        *transaction_fields_from_payload("value")))


def dedupe_topic_messages(records: DataFrame) -> DataFrame:
    """One row per distinct payload: its earliest copy's position and the number of copies."""
    msgs = transaction_messages(records).where(F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (msgs.groupBy("value").agg(first, F.count(F.lit(1)).alias("copies"))
            .select("first.partition", "first.offset",
                    F.col("value").cast("string").alias("value"), "copies"))


def normalized_customer(customer="CustomerID"):
    """CustomerID with surrounding white space and a trailing '.0' removed."""
    c = F.col(customer) if isinstance(customer, str) else customer
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\.0$", "")


def customer_key_anomalies(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """CustomerID texts that miss the review join only because of their formatting."""
    per_id = (lines.where(F.col("CustomerID").isNotNull())
              .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n_lines")))
    review_ids = reviews_per_customer(reviews)
    unmatched = per_id.join(review_ids.select("CustomerID"), "CustomerID", "left_anti")
    repaired = unmatched.withColumn("normalized", normalized_customer())
    return (repaired.join(review_ids.withColumnRenamed("CustomerID", "normalized"), "normalized")
            .select("CustomerID", "normalized", "n_lines", "n_reviews"))


def product_description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes sold under two or more description texts, with the texts."""
    pairs = (raw.select("StockCode", "Description")
             .where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
             .distinct())
    folded = F.upper(F.regexp_replace(F.regexp_replace("Description", r"^\s+|\s+$", ""), " +", " "))
    return (pairs.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("Description")).alias("variants"),
        (F.countDistinct(folded) == 1).alias("same_folded"))
        .where(F.col("n_variants") >= 2))


def review_coverage_by_country(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per country: buying customers, those the review join reaches, and the share."""
    buyers = (lines.where(known_customer()).select("Country", "CustomerID").distinct())
    reviewers = reviews_per_customer(reviews).select("CustomerID", F.lit(1).alias("reviewing"))
    flagged = buyers.join(reviewers, "CustomerID", "left")
    return (flagged.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("reviewing").alias("n_reviewing"))
        .withColumn("coverage", F.col("n_reviewing") / F.col("n_customers")))


def join_fanout_by_customer(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per matched customer: lines, reviews, joined rows and share of all joined rows.

    Both sides are counted per customer before joining, so a hot customer is one
    row on each side.
    """
    per_line = (lines.where(F.col("CustomerID").isNotNull())
                .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n_lines")))
    fan = (per_line.join(reviews_per_customer(reviews), "CustomerID")
           .withColumn("joined_rows", F.col("n_lines") * F.col("n_reviews")))
    total = fan.select(F.sum("joined_rows")).scalar()
    return fan.withColumn("share", F.col("joined_rows") / total)


def late_message_report(records: DataFrame) -> DataFrame:
    """Per lateness_days value, the number of transaction messages; oldest first."""
    msgs = transaction_messages(records)
    fields = msgs.select(F.col("timestamp").alias("sent_at"), *transaction_fields_from_payload("value"))
    dated = fields.select(
        "sent_at", parse_invoice_date("InvoiceDate").alias("invoice_date")
    ).where(F.col("invoice_date").isNotNull())
    sent_date = utc_date_of_millis(F.floor(F.unix_micros("sent_at") / 1000))
    return (dated.groupBy(F.datediff(sent_date, F.col("invoice_date")).cast("int")
                          .alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("n_messages"))
            .orderBy("lateness_days"))


# Reference SQL (DuckDB) for the quality checks.
_DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NUMBER_TEXT = (r"regexp_replace(regexp_replace(regexp_replace({c}, '^\s+|\s+$', '', 'g'), "
                r"'(\d)_(\d)', '\1\2', 'g'), '(\d)_(\d)', '\1\2', 'g')")
READ_FLAGS_CTE = rf"""texts AS (
  SELECT *, {_NUMBER_TEXT.format(c='Quantity')} AS qt, {_NUMBER_TEXT.format(c='UnitPrice')} AS pt,
         CAST(try_strptime(NULLIF(regexp_extract(InvoiceDate,
              '^\s*(\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}})', 1), ''), '%m/%d/%Y %H:%M') AS DATE) AS d
  FROM invoice_lines
), flags AS (
  SELECT *,
         NOT coalesce(regexp_full_match(qt, '{_DECIMAL_RE}')
                      AND TRY_CAST(qt AS DOUBLE) > -2147483649
                      AND TRY_CAST(qt AS DOUBLE) < 2147483648, FALSE) AS bad_q,
         NOT coalesce(regexp_full_match(pt, '{_DECIMAL_RE}')
                      OR regexp_full_match(lower(pt), '[+-]?nan|[+-]?(inf|infinity)'), FALSE) AS bad_p,
         d IS NULL AS bad_d
  FROM texts
)"""

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
WITH {READ_FLAGS_CTE}
SELECT InvoiceNo, StockCode, 'Quantity' AS field, Quantity AS raw FROM flags WHERE bad_q
UNION ALL SELECT InvoiceNo, StockCode, 'UnitPrice', UnitPrice FROM flags WHERE bad_p
UNION ALL SELECT InvoiceNo, StockCode, 'InvoiceDate', InvoiceDate FROM flags WHERE bad_d
"""


def _quality_column_sql(name: str, flag: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
       count(*) - count({name}) AS n_null,
       count(CASE WHEN regexp_full_match({name}, '\\s*') THEN 1 END) AS n_blank,
       count(CASE WHEN {name} IS NOT NULL AND NOT regexp_full_match({name}, '\\s*') AND {flag}
             THEN 1 END) AS n_unreadable,
       count(DISTINCT {name}) AS n_distinct
FROM flags"""


TRANSACTION_QUALITY_REPORT_SQL = f"WITH {READ_FLAGS_CTE}\n" + "\nUNION ALL\n".join(
    _quality_column_sql(name, {"Quantity": "bad_q", "UnitPrice": "bad_p",
                               "InvoiceDate": "bad_d"}.get(name, "FALSE"))
    for name in TRANSACTION_FIELDS)

DEDUPE_TRANSACTIONS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies
FROM invoice_lines GROUP BY ALL
"""

DEDUPE_TOPIC_MESSAGES_SQL = """
SELECT partition, "offset", decode(value) AS value, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM topic_records WHERE topic = 'shop.transactions' AND value IS NOT NULL
) AS ranked WHERE rn = 1
"""

_FIELD_SQL = ", ".join(
    f"json_extract_string(jo, '$.{f}') AS {f}" for f in TRANSACTION_FIELDS)
DECODED_MESSAGES_CTE = f"""decoded AS (
  SELECT partition, "offset", timestamp, {_FIELD_SQL}
  FROM (SELECT *, CASE WHEN json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'
                         THEN j END AS jo
        FROM (SELECT *, decode(value) AS j FROM topic_records
              WHERE topic = 'shop.transactions') AS t) AS m
)"""

DECODE_TRANSACTION_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT partition, "offset", {", ".join(TRANSACTION_FIELDS)} FROM decoded
"""

LATE_MESSAGE_REPORT_SQL = rf"""
WITH {DECODED_MESSAGES_CTE}
SELECT CAST(date_diff('day', d, CAST(timezone('UTC', timestamp) AS DATE)) AS INTEGER) AS lateness_days,
       count(*) AS n_messages
FROM (SELECT timestamp, CAST(try_strptime(NULLIF(regexp_extract(InvoiceDate,
             '^\s*(\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}})', 1), ''), '%m/%d/%Y %H:%M') AS DATE) AS d
      FROM decoded) AS dated
WHERE d IS NOT NULL GROUP BY 1 ORDER BY lateness_days
"""

_REVIEW_KEYS_CTE = """review_keys AS (
  SELECT CAST(user_id AS VARCHAR) AS k, count(*) AS n_reviews
  FROM product_reviews WHERE user_id IS NOT NULL GROUP BY 1
)"""

CUSTOMER_KEY_ANOMALIES_SQL = rf"""
WITH {_REVIEW_KEYS_CTE}, ids AS (
  SELECT CustomerID, count(*) AS n_lines FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1
)
SELECT CustomerID, normalized, n_lines, n_reviews FROM (
  SELECT *, regexp_replace(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g'), '\.0$', '') AS normalized
  FROM ids WHERE CustomerID NOT IN (SELECT k FROM review_keys)
) AS i JOIN review_keys r ON r.k = i.normalized
"""

PRODUCT_DESCRIPTION_VARIANTS_SQL = r"""
SELECT StockCode, count(*) AS n_variants, list_sort(list(Description)) AS variants,
       count(DISTINCT upper(regexp_replace(regexp_replace(Description, '^\s+|\s+$', '', 'g'),
                                           ' +', ' ', 'g'))) = 1 AS same_folded
FROM (SELECT DISTINCT StockCode, Description FROM invoice_lines
      WHERE StockCode IS NOT NULL AND Description IS NOT NULL) AS pairs
GROUP BY StockCode HAVING count(*) >= 2
"""


def _coverage_sql() -> str:
    from giftmart.functions.cleaning import CLEAN_CTE
    from giftmart.operators.sales import KNOWN_CUSTOMER_SQL
    return f"""
WITH {CLEAN_CTE}, {_REVIEW_KEYS_CTE}
SELECT Country, count(*) AS n_customers, count(r.k) AS n_reviewing,
       count(r.k) / count(*) AS coverage
FROM (SELECT DISTINCT Country, CustomerID FROM clean WHERE {KNOWN_CUSTOMER_SQL}) AS b
LEFT JOIN review_keys r ON r.k = b.CustomerID
GROUP BY Country
"""


REVIEW_COVERAGE_BY_COUNTRY_SQL = _coverage_sql()

JOIN_FANOUT_BY_CUSTOMER_SQL = f"""
WITH {_REVIEW_KEYS_CTE}, fan AS (
  SELECT l.CustomerID, l.n_lines, r.n_reviews, l.n_lines * r.n_reviews AS joined_rows
  FROM (SELECT CustomerID, count(*) AS n_lines FROM invoice_lines
        WHERE CustomerID IS NOT NULL GROUP BY 1) AS l
  JOIN review_keys r ON l.CustomerID = r.k
)
SELECT *, joined_rows / (SELECT sum(joined_rows) FROM fan) AS share FROM fan
"""
