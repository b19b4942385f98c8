"""Scheduled jobs: per-date customer aggregation and order enrichment, batch event processing and ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.operators import staging
from cartwheel.plans.events import DEFAULT_BATCH_ID
from cartwheel.plans.warehouse import Warehouse
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources import store
from cartwheel.sources.payloads import parse_event_payloads, payload_events
from cartwheel.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2025, 5, 31)


def customer_counts(customers: DataFrame, run_date: dt.date) -> DataFrame:
    """Customers to date and new sign-ups on ``run_date`` per (country, segment).

    Customers are first reduced per (country, segment, customer), so the
    distinct counts need no row expansion.
    """
    signed = customers.filter(F.col("signup_date") <= F.lit(run_date))
    per_customer = signed.groupBy("country_code", "customer_segment", "customer_id").agg(
        F.bool_or(F.col("signup_date") == F.lit(run_date)).alias("new")
    )
    return per_customer.groupBy("country_code", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers_to_date"),
        F.count_if("new").alias("new_signups"),
    ).select(F.lit(run_date).alias("run_date"), "country_code", "customer_segment", "customers_to_date", "new_signups")


def customer_aggregation(spark: SparkSession, tables_dir: str, output: str, run_date: dt.date) -> DataFrame:
    """Write one run date's customer counts as a new version of its ``run_date=`` partition and return it."""
    counts = customer_counts(Warehouse(spark, tables_dir).stg_customers, run_date)
    return store.write_partition(counts, output, "run_date", run_date).select(
        "run_date", "country_code", "customer_segment", "customers_to_date", "new_signups"
    )


def customer_aggregation_job(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customer counts per country and segment for one run date, in that date's partition."""
    return customer_aggregation(spark, tables_dir, f"{fresh_dir(spark, 'customer_aggregation')}/counts", run_date)


ENRICHED_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "payment_method", "order_total", "order_subtotal",
    "product_id", "product_name", "category", "price_category", "unit_price",
]


def enrich_orders(orders: DataFrame, products: DataFrame, run_date: dt.date) -> DataFrame:
    """That date's orders, any status, with the attributes of the product their subtotal band names."""
    day = orders.filter(F.col("order_date") == F.lit(run_date)).withColumn(
        "product_id", staging.product_for_subtotal(F.col("order_subtotal"))
    )
    attrs = products.select("product_id", "product_name", "category", "price_category", "unit_price")
    return day.join(attrs, "product_id", "left").select(*ENRICHED_ORDER_COLUMNS)


def order_enrichment(spark: SparkSession, tables_dir: str, output: str, run_date: dt.date) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    enriched = enrich_orders(w.stg_orders, w.stg_products, run_date)
    return store.write_partition(enriched, output, "order_date", run_date).select(*ENRICHED_ORDER_COLUMNS)


def order_enrichment_job(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One date's orders enriched with product attributes, written to that date's partition."""
    return order_enrichment(spark, tables_dir, f"{fresh_dir(spark, 'order_enrichment')}/orders", run_date)


DEFAULT_LINEAGE_TIME = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = "run-0001"


def stamp_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders with their load time and run id."""
    return staging.stamp_lineage(Warehouse(spark, tables_dir).stg_orders, DEFAULT_LINEAGE_TIME, DEFAULT_RUN_ID)


EVENT_TABLES = ["enrich_events", "user_sessions", "product_interactions", "product_metrics", "hourly_metrics"]


def process_events(spark: SparkSession, events: DataFrame, output: str) -> DataFrame:
    """Validate and enrich events once, then derive sessions, products and hours from the written events.

    Returns (table_name, row_count) of the five written tables, counted as they are written.
    """
    enriched = ev.enrich_events(ev.valid_events(ev.validate_events(events)))
    # Rebalance by date: adaptive execution splits a large date over several tasks and merges
    # small ones, so each date folder gets a few well-sized files.
    balanced = enriched.hint("rebalance", "event_date")
    counts = {"enrich_events": store.write_counted(balanced, f"{output}/enrich_events", partition_by=("event_date",))}
    stored = store.read_table_version(spark, f"{output}/enrich_events", enriched.schema).select(*ev.EVENT_COLUMNS)
    derived = {
        "user_sessions": em.user_sessions(stored),
        "product_interactions": em.product_interactions(stored),
        "product_metrics": em.product_metrics(stored),
        "hourly_metrics": em.hourly_metrics(stored),
    }
    for name, df in derived.items():
        counts[name] = store.write_counted(df, f"{output}/{name}")
    return spark.createDataFrame([(n, counts[n]) for n in EVENT_TABLES], "table_name string, row_count bigint")


def event_processing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and enrich raw events and write sessions, product and hourly tables."""
    use_utc(spark)
    return process_events(spark, read_table(spark, tables_dir, "raw_events"), fresh_dir(spark, "event_processing"))


STORE_COLUMNS = ["ingest_seq"] + ev.EVENT_COLUMNS
MSG_NOT_OBJECT = "payload is not a JSON object"


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads parsed and validated: ingest_seq, parse_ok, raw text, event columns, errors, is_valid.

    A payload that is not a JSON object carries one error saying so.
    """
    parsed = parse_event_payloads(payloads.withColumn("_raw", F.col("payload")))
    events = payload_events(parsed.withColumnRenamed("_raw", "raw_payload"), extra=("raw_payload",))
    errors = F.when(F.col("parse_ok"), ev.validation_errors()).otherwise(F.array(F.lit(MSG_NOT_OBJECT)))
    return events.select(
        "ingest_seq", "parse_ok", F.col("raw_payload").alias("payload"), *ev.EVENT_COLUMNS, errors.alias("errors")
    ).withColumn("is_valid", F.col("parse_ok") & (F.size("errors") == 0))


STORED = "events"
QUARANTINED = "quarantine"
QUARANTINE_COLUMNS = ["ingest_seq", "parse_ok", "payload", "errors"]


def payload_route() -> Column:
    return F.when(F.col("is_valid"), F.lit(STORED)).otherwise(F.lit(QUARANTINED))


def ingest_batch(payloads: DataFrame, path: str, batch_id: str) -> dict:
    """Parse and validate a batch of payloads in one pass: valid events stored, the rest quarantined.

    Stored rows keep the sequence number and event columns; quarantined rows
    keep the raw text and errors. Counts are observed during the write.
    """
    checked = checked_payloads(payloads)
    routed = checked.withColumn(store.ROUTE, payload_route()).drop("is_valid")
    counts = store.append_routed(
        routed, path, batch_id,
        {
            "payloads": F.count(F.lit(1)),
            "parsed": F.count_if("parse_ok"),
            "valid": F.count_if(F.col(store.ROUTE) == STORED),
        },
    )
    return {"batch_id": batch_id, **counts, "quarantined": counts["payloads"] - counts["valid"]}


def ingested_events(spark: SparkSession, path: str) -> DataFrame:
    return store.read_route(spark, path, STORED, STORE_COLUMNS)


def quarantined_payloads(spark: SparkSession, path: str) -> DataFrame:
    return store.read_route(spark, path, QUARANTINED, QUARANTINE_COLUMNS)


def event_batch_ingest(spark: SparkSession, tables_dir: str, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """The received payloads as one batch: parsed, validated, stored or quarantined; counts reported."""
    use_utc(spark)
    base = fresh_dir(spark, "event_batch_ingest")
    payloads = read_table(spark, tables_dir, "event_payloads")
    c = ingest_batch(payloads, f"{base}/ingested", batch_id)
    return spark.createDataFrame(
        [(c["batch_id"], c["payloads"], c["parsed"], c["valid"], c["quarantined"])],
        "batch_id string, payloads bigint, parsed bigint, valid bigint, quarantined bigint",
    )
