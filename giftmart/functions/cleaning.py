"""Typing of raw invoice lines with native Spark expressions.

Exported invoice lines arrive as text. Quantities and prices are read the way a
lenient decimal reader does (surrounding white space ignored, ``1_000`` allowed,
exponents allowed) and fall back to 0 / 0.0 when the text cannot be read, so no
line is ever dropped. Dates are read from a leading ``M/d/yyyy H:mm``.
Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding white space, and an underscore between two digits.
_EDGE_SPACE = r"^\s+|\s+$"
_DIGIT_UNDERSCORE = r"(?<=\d)_(?=\d)"
# A plain decimal number: sign, digits with an optional point, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Non-finite spellings a lenient reader accepts, any case.
_NAN = r"(?i)^[+-]?nan$"
_NEG_INF = r"(?i)^-(inf|infinity)$"
_POS_INF = r"(?i)^\+?(inf|infinity)$"
# A leading M/d/yyyy H:mm after optional white space; the rest of the text is ignored.
_INVOICE_DATE_HEAD = r"^\s*(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2})"
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"

_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space a lenient number reader ignores around a number.
_SPACE_CHARS = " \t\n\u000b\f\r"


def number_text(c) -> Column:
    """The text of a number as read: trimmed, digit-group underscores removed."""
    trimmed = F.trim(_col(c), F.lit(_SPACE_CHARS))
    return F.when(trimmed.contains("_"), F.regexp_replace(trimmed, _DIGIT_UNDERSCORE, "")) \
        .otherwise(trimmed)


def read_number(c) -> Column:
    """Read text as a double; NULL when it is not a number. NaN and infinities are kept."""
    t = number_text(c)
    return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
            .when(t.rlike(_NAN), F.lit(float("nan")))
            .when(t.rlike(_NEG_INF), F.lit(float("-inf")))
            .when(t.rlike(_POS_INF), F.lit(float("inf"))))


def _int_or_null(d: Column) -> Column:
    in_range = (~F.isnan(d)) & (d > F.lit(_INT_LOW)) & (d < F.lit(_INT_HIGH))
    return F.when(in_range, d.cast("int"))


def safe_int(c) -> Column:
    """Whole-number quantity: read as a number, truncated toward zero, 0 on any failure.

    NaN, infinities and values outside the int range also give 0.
    """
    return F.coalesce(_int_or_null(read_number(c)), F.lit(0))


def safe_double(c) -> Column:
    """Price as a double, 0.0 when unreadable; NaN and infinities stay."""
    return F.coalesce(read_number(c), F.lit(0.0))


def parse_invoice_date(c) -> Column:
    """Date of a leading ``M/d/yyyy H:mm``; NULL when absent or not a real date or time."""
    head = F.regexp_extract(_col(c), _INVOICE_DATE_HEAD, 1)
    return F.to_date(F.try_to_timestamp(head, F.lit(INVOICE_DATE_PATTERN)))


def unreadable_quantity(c) -> Column:
    """True where the quantity falls back to 0 (null, blank, not a number, NaN, inf, out of range)."""
    return _int_or_null(read_number(c)).isNull()


def unreadable_price(c) -> Column:
    """True where the price falls back to 0.0; NaN and infinities count as readable."""
    return read_number(c).isNull()


def unreadable_date(c) -> Column:
    """True where no invoice date can be read."""
    return parse_invoice_date(c).isNull()


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Type raw invoice lines; one output row per input row, nothing dropped.

    Text columns are copied unchanged; Quantity becomes int, UnitPrice double and
    InvoiceDate date. Numbers are read once into helper columns and then
    narrowed, so no row evaluates a regular expression twice.
    """
    read = raw.select(
        "InvoiceNo", "StockCode", "Description", "InvoiceDate", "CustomerID", "Country",
        read_number("Quantity").alias("_quantity"), read_number("UnitPrice").alias("_price"))
    return read.select(
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        F.coalesce(_int_or_null(F.col("_quantity")), F.lit(0)).alias("Quantity"),
        parse_invoice_date("InvoiceDate").alias("InvoiceDate"),
        F.coalesce(F.col("_price"), F.lit(0.0)).alias("UnitPrice"),
        F.col("CustomerID"),
        F.col("Country"),
    )


def clean_columns() -> list[Column]:
    """The eight typed columns of a clean line, as expressions over the raw columns."""
    return [
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        safe_int("Quantity").alias("Quantity"),
        parse_invoice_date("InvoiceDate").alias("InvoiceDate"),
        safe_double("UnitPrice").alias("UnitPrice"),
        F.col("CustomerID"),
        F.col("Country"),
    ]


# Reference SQL (DuckDB) stating the same reading rules over the raw ``invoice_lines``
# table; other reference queries use it as their ``clean`` input.
CLEAN_TRANSACTIONS_SQL = r"""
SELECT InvoiceNo, StockCode, Description,
       CASE WHEN regexp_full_match(qt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(qt AS DOUBLE) > -2147483649 AND TRY_CAST(qt AS DOUBLE) < 2147483648
            THEN CAST(trunc(TRY_CAST(qt AS DOUBLE)) AS INTEGER) ELSE 0 END AS Quantity,
       CAST(try_strptime(NULLIF(regexp_extract(InvoiceDate,
            '^\s*(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2})', 1), ''), '%m/%d/%Y %H:%M') AS DATE)
            AS InvoiceDate,
       CASE WHEN regexp_full_match(pt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(pt AS DOUBLE)
            WHEN regexp_full_match(lower(pt), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(lower(pt), '-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_full_match(lower(pt), '\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE)
            ELSE 0.0 END AS UnitPrice,
       CustomerID, Country
FROM (
  SELECT *,
         regexp_replace(regexp_replace(regexp_replace(Quantity, '^\s+|\s+$', '', 'g'),
                        '(\d)_(\d)', '\1\2', 'g'), '(\d)_(\d)', '\1\2', 'g') AS qt,
         regexp_replace(regexp_replace(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g'),
                        '(\d)_(\d)', '\1\2', 'g'), '(\d)_(\d)', '\1\2', 'g') AS pt
  FROM invoice_lines
) AS raw_lines
"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause of named reference-SQL fragments (``name AS (...)``)."""
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN_CTE = f"clean AS ({CLEAN_TRANSACTIONS_SQL})"


def invoice_instant(c) -> Column:
    """Event time of an invoice line: its wall-clock ``M/d/yyyy H:mm`` read as UTC.

    Built from the validated date plus hours and minutes, so day boundaries of
    time windows fall on the invoice's own midnight whatever the session time
    zone. NULL where no invoice date can be read.
    """
    head = F.regexp_extract(_col(c), _INVOICE_DATE_HEAD, 1)
    hour = F.regexp_extract(head, r" (\d{1,2}):", 1).cast("bigint")
    minute = F.regexp_extract(head, r":(\d{2})$", 1).cast("bigint")
    seconds = F.unix_date(parse_invoice_date(c)).cast("bigint") * 86400 + hour * 3600 + minute * 60
    return F.timestamp_seconds(seconds)
