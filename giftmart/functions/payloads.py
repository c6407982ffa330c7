"""Decoding of message payloads (UTF-8 JSON objects) against fixed schemas.

A payload must be exactly one JSON value: with text after it, a second value or
single quotes it is malformed. Parsing is permissive: a malformed, empty or null payload yields NULL fields, and a
value of the wrong JSON type nulls only its own field. Field names match exactly
(case-sensitive); extra keys are ignored. For text fields a non-string JSON value
is kept as its JSON text, so a number ``6`` reads as ``'6'`` and ``2.10`` as ``'2.10'``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from giftmart.schemas import FEED_REVIEW, RAW_TRANSACTION, STREAMED_REVIEW


def _text(value) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, for which the value is worked out once per row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _boxed(text: Column, schema: DataType, depth: int, **options: str) -> Column:
    """``text`` read as the content of nested arrays within an object: NULL, or the values that it holds."""
    wrapper = StructType([StructField("v", ArrayType(schema))])
    boxed = F.concat(F.lit('{"v":' + "[" * depth), text, F.lit("]" * depth + "}"))
    return F.from_json(boxed, wrapper, {"allowSingleQuotes": "false", **options})["v"]


def _closes_nothing(text: Column) -> Column:
    """Whether a text that reads as one value in a box is one: it might end the box and open another.

    What does so in one array is a fault in two, and takes a closing bracket.
    """
    return ~text.contains("]") | F.coalesce(F.size(_boxed(text, ArrayType(StringType()), 2)) == 1, F.lit(False))


def json_value(text: Column, schema: DataType, **options: str) -> Column:
    """The one JSON value that ``text`` holds, read by ``schema``; NULL if it is malformed.

    Spark's reader stops after the first value. Read as the only element of an array
    within an object, whatever follows that value is a fault or a second element.
    """
    return once(text, lambda t: once(_boxed(t, schema, 1, **options), lambda values: F.when(
        (F.size(values) == 1) & _closes_nothing(t), values[0])))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value (false for NULL and blank text)."""
    return once(text, lambda t: F.coalesce(
        (F.size(_boxed(t, StringType(), 1, allowNonNumericNumbers="false")) == 1) & _closes_nothing(t), F.lit(False)))


def numbers_as_text(text: Column, schema: StructType) -> Column:
    """A payload with quotes around the numbers of its text fields, which the reader would write anew (2.10 as 2.1)."""
    names = "|".join(f.name for f in schema if isinstance(f.dataType, StringType))
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'("(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def decode_transaction_payload(value="value") -> Column:
    """Struct of the eight raw transaction fields parsed from a payload."""
    return json_value(numbers_as_text(_text(value), RAW_TRANSACTION), RAW_TRANSACTION)


def fields_of(record: Column) -> Column:
    """The fields of a record as top-level columns, all NULL for a NULL record.

    As separate columns, each of them would decode the payload anew.
    """
    return F.inline(F.array(record))


def transaction_fields_from_payload(value="value") -> list[Column]:
    """The eight raw transaction fields as top-level columns, for one ``select``."""
    return [fields_of(decode_transaction_payload(value))]


def decode_review_payload(value="value", images_as_records: bool = False) -> Column:
    """Struct of the ten review fields; images as JSON text unless ``images_as_records``."""
    schema = FEED_REVIEW if images_as_records else STREAMED_REVIEW
    return json_value(numbers_as_text(_text(value), schema), schema)
