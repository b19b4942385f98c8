"""Event jobs over the raw event tables in ``tables_dir``."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources import store
from cartwheel.sources.payloads import parse_event_payloads as parse_payloads
from cartwheel.sources.tables import read_table

DEFAULT_BATCH_ID = "batch-0001"
# Default time at which event checks are evaluated.
DEFAULT_CHECK_TIME = dt.datetime(2025, 6, 5, tzinfo=dt.timezone.utc)


class EventData:
    """Raw events, their validation and the valid (stored) events."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "raw_events")

    @cached_property
    def validated(self) -> DataFrame:
        return ev.validate_events(self.raw_events)

    @cached_property
    def valid(self) -> DataFrame:
        return ev.valid_events(self.validated)


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event with the errors and warnings of the ingest rules."""
    return EventData(spark, tables_dir).validated


STORED = "events"
QUARANTINED = "quarantine"


def route_events(validated: DataFrame, path: str, batch_id: str) -> dict[str, int]:
    """Append a validated batch in one pass: valid events to the store route, the rest with errors to quarantine."""
    route = F.when(F.col("is_valid"), F.lit(STORED)).otherwise(F.lit(QUARANTINED))
    rows = validated.select(*ev.EVENT_COLUMNS, "errors", route.alias(store.ROUTE))
    return store.append_routed(
        rows, path, batch_id, {"events": F.count(F.lit(1)), "valid": F.count_if(F.col(store.ROUTE) == STORED)}
    )


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    return store.read_route(spark, path, STORED, ev.EVENT_COLUMNS)


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    return store.read_route(spark, path, QUARANTINED, ev.EVENT_COLUMNS + ["errors"])


def split_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events go to the event store; the invalid ones are returned from the quarantine."""
    data = EventData(spark, tables_dir)
    path = f"{fresh_dir(spark, 'split_valid_events')}/events"
    route_events(data.validated, path, DEFAULT_BATCH_ID)
    return quarantine(spark, path)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and invalid events, pass rate and events with warnings."""
    return ev.validation_summary(EventData(spark, tables_dir).validated)


def validation_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events carrying each validation message."""
    return ev.validation_error_counts(EventData(spark, tables_dir).validated)


def daily_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's received events against the targets for valid and timely events."""
    return ev.daily_quality_scorecard(EventData(spark, tables_dir).validated)


def append_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid events as one batch to a new event store and report rows written."""
    path = f"{fresh_dir(spark, 'append_events')}/events"
    store.append(EventData(spark, tables_dir).valid, path, DEFAULT_BATCH_ID)
    return (
        spark.read.parquet(path)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows_written"))
    )


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with UTC time parts, device category and price tier."""
    return ev.enrich_events(EventData(spark, tables_dir).valid)


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled hourly metrics of valid events for May 2025."""
    return em.hourly_metrics(EventData(spark, tables_dir).valid)


def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day metrics of valid events for May 2025."""
    return em.product_metrics(EventData(spark, tables_dir).valid)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session summaries of valid events."""
    return em.user_sessions(EventData(spark, tables_dir).valid)


def product_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product interaction counts of valid events."""
    return em.product_interactions(EventData(spark, tables_dir).valid)


def event_stats(spark: SparkSession, tables_dir: str, event_type: str | None = None) -> DataFrame:
    """Stored (valid) event counts per type and overall, or the count of one type (0 if there are none)."""
    valid = EventData(spark, tables_dir).valid
    if event_type is None:
        return em.event_stats(valid)
    of_type = valid.filter(em.is_type(event_type))
    return of_type.agg(F.lit(event_type).alias("event_type"), F.count(F.lit(1)).alias("event_count"))


def latest_events(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The most recent stored events."""
    return em.latest_events(EventData(spark, tables_dir).valid, limit)


def approx_hourly_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per hour of valid events in May 2025."""
    return em.approx_hourly_unique_users(EventData(spark, tables_dir).valid)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device category in May 2025: sessions that viewed, added to cart and purchased."""
    return em.conversion_funnel(ev.enrich_events(EventData(spark, tables_dir).valid))


def parse_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request bodies parsed into typed events, unparsable ones flagged."""
    use_utc(spark)
    return parse_payloads(read_table(spark, tables_dir, "event_payloads"))


def all_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics of every hour holding a valid event, whatever its date."""
    return em.hourly_aggregates(EventData(spark, tables_dir).valid)



def rolling_active_users(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 5, 1), last: dt.date = dt.date(2025, 5, 31)
) -> DataFrame:
    """Daily, weekly and monthly active users and new users for each day of a range."""
    return em.rolling_active_users(EventData(spark, tables_dir).valid, first, last)


#: Where the received events are cut into loads.
LOAD_STARTS = [dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc) for day in (11, 21)]


def deduplicated_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid events, each stored once however often it was copied, retried or redelivered.

    Events are loaded in the order of their receipt. The last load is run twice, as after a failure, which changes nothing.
    """
    received = ev.as_deliveries(EventData(spark, tables_dir).valid)
    table = store.CombiningTable(spark, fresh_dir(spark, "unique_events"), ev.unique_events)
    number = sum((F.col("created_at") >= F.lit(start)).cast("int") for start in LOAD_STARTS)
    for load in (*range(len(LOAD_STARTS) + 1), len(LOAD_STARTS)):
        table.load(received.filter(number == load), load)
    return table.read()
