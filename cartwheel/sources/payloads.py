"""Raw JSON request bodies parsed into typed events.

Payloads are parsed to Spark's VARIANT type (``try_parse_json``), which keeps
each member's JSON type. That separates a JSON string from a number with the
same text, decodes Unicode escapes, and flags anything that is not a JSON
object instead of dropping it. Everything stays in JVM expressions.

The parser stops at the end of the first value and would pass over what follows
it. Each payload is therefore parsed inside an array and inside an object, which
both fail if anything but white space follows the value. A payload that repeats
a member is ambiguous and flagged as unparsable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.rules import ISO_INSTANT_PATTERN

# Event members read as text when they are JSON strings.
TEXT_FIELDS = [
    "event_id", "event_type", "session_id", "user_id", "page_url", "device_type", "country", "ip_address",
    "product_id", "category",
]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"

PARSED_COLUMNS = [
    "ingest_seq", "received_at", "parse_ok", "event_id", "event_type", "timestamp_text", "event_time",
    "session_id", "user_id", "page_url", "device_type", "country", "ip_address", "product_id", "category",
    "price", "quantity",
]


def _member(field: str) -> Column:
    return F.expr(f"variant_get(_v, '$.{field}')")


def _json_type(field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def _text(field: str) -> Column:
    return F.when(_json_type(field) == "STRING", F.expr(f"try_variant_get(_v, '$.{field}', 'string')"))


def _instant(text: Column) -> Column:
    """An ISO-8601 instant with 'Z' or a numeric offset, as a UTC timestamp; else NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.expr("try_cast(_ts_text AS timestamp)"))


def _price() -> Column:
    kind = _json_type("price")
    number = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT") | kind.isin(INTEGER_TYPES)
    return (
        F.when(number, F.expr("try_variant_get(_v, '$.price', 'decimal(10,2)')"))
        .when(kind == "STRING", F.expr("try_cast(try_variant_get(_v, '$.price', 'string') AS decimal(10,2))"))
    )


def _quantity() -> Column:
    kind = _json_type("quantity")
    text = F.expr("try_variant_get(_v, '$.quantity', 'string')")
    return (
        F.when(kind.isin(INTEGER_TYPES), F.expr("try_variant_get(_v, '$.quantity', 'int')"))
        .when((kind == "STRING") & text.rlike(INTEGER_TEXT_PATTERN), F.expr("try_cast(trim(try_variant_get(_v, '$.quantity', 'string')) AS int)"))
    )


def parse_event_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One typed row per payload; ``parse_ok`` is false (and fields NULL) unless it is a JSON object."""
    parsed = payloads.withColumn("_array", F.expr(f"try_parse_json(concat('[', {payload_col}, ']'))")).withColumn(
        "_v",
        F.expr(
            f"""CASE WHEN try_parse_json(concat('{{"v":', {payload_col}, '}}')) IS NOT NULL
            AND variant_get(_array, '$[1]') IS NULL THEN variant_get(_array, '$[0]') END"""
        ),
    )
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("_ok", is_object).withColumn("_v", F.when(F.col("_ok"), F.col("_v")))
    parsed = parsed.withColumn("_ts_text", _text("timestamp"))
    keep = [c for c in payloads.columns if c != payload_col]
    return parsed.select(
        *keep,
        F.col("_ok").alias("parse_ok"),
        *[_text(f).alias(f) for f in TEXT_FIELDS[:2]],
        F.col("_ts_text").alias("timestamp_text"),
        _instant(F.col("_ts_text")).alias("event_time"),
        *[_text(f).alias(f) for f in TEXT_FIELDS[2:]],
        _price().alias("price"),
        _quantity().alias("quantity"),
    )


def payload_events(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed payloads shaped as events: event time as ``timestamp``, receipt time as ``created_at``."""
    return parsed.select(
        *extra,
        "ingest_seq", "parse_ok", "event_id", "event_type", F.col("event_time").alias("timestamp"), "session_id",
        "user_id", "page_url", "device_type", "country", "ip_address", "product_id", "category", "price",
        "quantity", F.col("received_at").alias("created_at"),
    )
