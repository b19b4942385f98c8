"""Web-event validation, routing and enrichment.

Validation reports every broken rule of a row, not just the first: each rule
is a ``when(rule, message)`` and ``array_compact`` drops the rules that hold.
It is a narrow projection shared by batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.rules import is_country_code, is_ip_address, is_uuid, is_well_formed_url

EVENT_COLUMNS = [
    "event_id", "event_type", "timestamp", "session_id", "user_id", "page_url", "device_type", "country",
    "ip_address", "product_id", "category", "price", "quantity", "created_at",
]

# Event types accepted at ingest (case-sensitive).
EVENT_TYPES = ["page_view", "click", "search", "add_to_cart", "purchase", "login", "logout"]

# How far an event time may lie after its ingest time.
FUTURE_TOLERANCE_HOURS = 1

# Validation messages, in reporting order.
MSG_EVENT_ID_REQUIRED = "event_id is required"
MSG_EVENT_ID_UUID = "event_id is not a valid UUID"
MSG_TIMESTAMP_REQUIRED = "timestamp is required"
MSG_TIMESTAMP_FUTURE = "timestamp is in the future"
MSG_SESSION_REQUIRED = "session_id is required"
MSG_EVENT_TYPE = "invalid event_type"
MSG_PRICE_NEGATIVE = "price must not be negative"
MSG_PRODUCT_REQUIRED = "product_id is required for purchase"
MSG_COUNTRY = "invalid country"
MSG_IP = "invalid ip_address"
MSG_USER_MISSING = "user_id is missing"
MSG_URL_MALFORMED = "page_url is malformed"


def _messages(rules: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in rules]))


def validation_errors() -> Column:
    c = F.col
    return _messages(
        [
            (c("event_id").isNull(), MSG_EVENT_ID_REQUIRED),
            (c("event_id").isNotNull() & ~is_uuid(c("event_id")), MSG_EVENT_ID_UUID),
            (c("timestamp").isNull(), MSG_TIMESTAMP_REQUIRED),
            (
                c("timestamp") > c("created_at") + F.expr(f"INTERVAL {FUTURE_TOLERANCE_HOURS} HOURS"),
                MSG_TIMESTAMP_FUTURE,
            ),
            (c("session_id").isNull(), MSG_SESSION_REQUIRED),
            (c("event_type").isNull() | ~c("event_type").isin(EVENT_TYPES), MSG_EVENT_TYPE),
            (c("price") < 0, MSG_PRICE_NEGATIVE),
            ((c("event_type") == "purchase") & c("product_id").isNull(), MSG_PRODUCT_REQUIRED),
            (c("country").isNotNull() & ~is_country_code(c("country")), MSG_COUNTRY),
            (c("ip_address").isNotNull() & ~is_ip_address(c("ip_address")), MSG_IP),
        ]
    )


def validation_warnings() -> Column:
    c = F.col
    return _messages(
        [
            (c("user_id").isNull(), MSG_USER_MISSING),
            (c("page_url").isNotNull() & ~is_well_formed_url(c("page_url")), MSG_URL_MALFORMED),
        ]
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Every event with ``errors``, ``warnings`` (never NULL) and ``is_valid`` (no errors)."""
    return events.select(
        *EVENT_COLUMNS,
        validation_errors().alias("errors"),
        validation_warnings().alias("warnings"),
    ).withColumn("is_valid", F.size("errors") == 0)


def valid_events(validated: DataFrame) -> DataFrame:
    """Events that pass validation, with the event columns only."""
    return validated.filter(F.col("is_valid")).select(*EVENT_COLUMNS)


def quarantined_events(validated: DataFrame) -> DataFrame:
    """Events that fail validation, with their errors."""
    return validated.filter(~F.col("is_valid")).select(*EVENT_COLUMNS, "errors")


def validation_summary(validated: DataFrame) -> DataFrame:
    """One row: total, valid and invalid events, pass rate and events with warnings."""
    total = F.count(F.lit(1))
    valid = F.count_if("is_valid")
    return validated.agg(
        total.alias("total_events"),
        valid.alias("valid_events"),
        (total - valid).alias("invalid_events"),
        F.try_divide(valid.cast("double"), total).alias("pass_rate"),
        F.count_if(F.size("warnings") > 0).alias("events_with_warnings"),
    )


#: Daily targets: the share of valid events, and the share received within so many seconds.
VALID_TARGET, ON_TIME_TARGET, ON_TIME_SECONDS = 0.995, 0.95, 300


def daily_quality_scorecard(validated: DataFrame) -> DataFrame:
    """Per UTC day of receipt: shares of valid and timely events, repeated events and the most frequent error.

    An event counts as repeated on every receipt but the first in the whole table. Events are counted per day and set
    of errors first, so a busy day is a few rows before anything is shuffled. Events without a time of receipt belong
    to no day.
    """
    received = validated.filter(F.col("created_at").isNotNull())
    delay = F.unix_micros("created_at") - F.unix_micros("timestamp")
    by_errors = received.groupBy(F.to_date("created_at").alias("ingest_date"), "errors").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_id").alias("with_id"),
        F.count("timestamp").alias("with_time"),
        F.count_if(delay <= ON_TIME_SECONDS * 1_000_000).alias("on_time"),
    )
    # One row without a message stands for all events of a set of errors, and one for each message.
    messages = F.concat(F.array(F.lit(None).cast("string")), F.col("errors"))
    by_message = (
        by_errors.withColumn("valid", F.when(F.size("errors") == 0, F.col("events")).otherwise(0))
        .withColumn("message", F.explode(messages))
        .groupBy("ingest_date", "message")
        .agg(*(F.sum(name).alias(name) for name in ("events", "valid", "with_id", "with_time", "on_time")))
    )
    total = F.col("message").isNull()
    days = by_message.groupBy("ingest_date").agg(
        *(F.sum(F.when(total, F.col(name))).alias(name) for name in ("events", "valid", "with_id", "with_time", "on_time")),
        F.min(F.when(~total, F.struct(-F.col("events"), "message")))["message"].alias("top_error"),
    )
    first_seen = received.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min("created_at").alias("first"))
    firsts = first_seen.groupBy(F.to_date("first").alias("ingest_date")).agg(F.count(F.lit(1)).alias("first_events"))
    valid_share = F.col("valid") / F.col("events")
    on_time_share = F.try_divide("on_time", "with_time")
    return days.join(firsts, "ingest_date", "left").select(
        "ingest_date",
        "events",
        valid_share.alias("valid_share"),
        on_time_share.alias("on_time_share"),
        (F.col("with_id") - F.coalesce("first_events", F.lit(0))).alias("repeated_events"),
        "top_error",
        (valid_share >= VALID_TARGET).alias("valid_target_met"),
        F.coalesce(on_time_share >= ON_TIME_TARGET, F.lit(False)).alias("on_time_target_met"),
    )


def validation_error_counts(validated: DataFrame) -> DataFrame:
    """How many events carry each error and warning message."""
    tagged = F.concat(
        F.transform("errors", lambda m: F.struct(F.lit("error").alias("level"), m.alias("message"))),
        F.transform("warnings", lambda m: F.struct(F.lit("warning").alias("level"), m.alias("message"))),
    )
    return (
        validated.select(F.explode(tagged).alias("m"))
        .groupBy(F.col("m.level").alias("level"), F.col("m.message").alias("message"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


# Price tiers: below 50 budget, below 200 mid-range, below 1000 premium, else luxury.
PRICE_TIERS = [(50, "budget"), (200, "mid-range"), (1000, "premium")]
TOP_PRICE_TIER = "luxury"
# Device types reported as mobile or desktop; any other value is 'other'.
MOBILE_DEVICES = ["mobile", "tablet"]
DESKTOP_DEVICES = ["desktop"]

ENRICHED_COLUMNS = EVENT_COLUMNS + [
    "hour", "event_date", "day_of_week", "hour_of_day", "is_weekend", "device_category", "price_tier",
]


def price_tier(price: Column) -> Column:
    expr = None
    for bound, name in PRICE_TIERS:
        expr = F.when(price < bound, F.lit(name)) if expr is None else expr.when(price < bound, F.lit(name))
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(TOP_PRICE_TIER)))


def device_category(device: Column) -> Column:
    d = F.lower(F.trim(device))
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d.isin(MOBILE_DEVICES), F.lit("mobile"))
        .when(d.isin(DESKTOP_DEVICES), F.lit("desktop"))
        .otherwise(F.lit("other"))
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Events plus UTC hour, date, weekday (Monday 0), hour of day, weekend flag, device and price tier.

    Times follow the session time zone, which the jobs set to UTC.
    """
    ts = F.col("timestamp")
    dow = F.weekday(ts)
    return events.select(
        *EVENT_COLUMNS,
        F.date_trunc("hour", ts).alias("hour"),
        F.to_date(ts).alias("event_date"),
        dow.alias("day_of_week"),
        F.hour(ts).alias("hour_of_day"),
        dow.isin(5, 6).alias("is_weekend"),
        device_category(F.col("device_type")).alias("device_category"),
        price_tier(F.col("price")).alias("price_tier"),
    )


def as_deliveries(events: DataFrame) -> DataFrame:
    """Events as received, each counted as one delivery."""
    return events.select(*EVENT_COLUMNS, F.lit(1).cast("long").alias("deliveries"), F.col("created_at").alias("last_received_at"))


def unique_events(deliveries: DataFrame) -> DataFrame:
    """One row per event id, whatever its case: the event as first received, its deliveries and the last of them.

    Among rows received at the same time the smallest counts, column by column.
    """
    row = F.struct(F.col("created_at").alias("received"), *EVENT_COLUMNS)
    return deliveries.groupBy(F.lower("event_id").alias("_id")).agg(
        F.min(row).alias("_first"), F.sum("deliveries").alias("deliveries"), F.max("last_received_at").alias("last_received_at")
    ).select(*[F.col(f"_first.{c}").alias(c) for c in EVENT_COLUMNS], "deliveries", "last_received_at")
