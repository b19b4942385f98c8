"""The raw input tables, read from one folder of Parquet files.

Each table is ``<tables_dir>/<name>.parquet``. Columns are selected in their
declared order so later projections prune the scan to what they use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables (all columns nullable).
RAW_SCHEMAS = {
    "raw_customers": "customer_id bigint, first_name string, last_name string, email string, "
    "signup_date date, country string, customer_segment string",
    "raw_orders": "order_id bigint, customer_id bigint, order_date date, order_status string, "
    "payment_method string, order_total decimal(10,2), shipping_cost decimal(10,2)",
    "raw_products": "product_id bigint, product_name string, category string, unit_price decimal(10,2), "
    "cost decimal(10,2), supplier string",
    "order_lines": "order_id bigint, line_number int, product_id bigint, quantity int",
    "customer_updates": "customer_id bigint, first_name string, last_name string, email string, "
    "country string, customer_segment string, updated_at timestamp",
    "model_runs": "run_id string, model_name string, run_started_at timestamp, run_completed_at timestamp, "
    "rows_affected bigint, status string",
    "raw_events": "event_id string, event_type string, timestamp timestamp, session_id string, user_id string, "
    "page_url string, device_type string, country string, ip_address string, product_id string, "
    "category string, price decimal(10,2), quantity int, created_at timestamp",
    "event_payloads": "ingest_seq bigint, received_at timestamp, payload string",
}


def _fields(ddl: str) -> list[tuple[str, str]]:
    """Split 'a bigint, b decimal(10,2)' into names and types (commas inside parentheses stay)."""
    parts = re.split(r",\s*(?![^()]*\))", ddl)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no schema inference on the driver)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    ddl = RAW_SCHEMAS.get(name)
    if ddl is None:
        return spark.read.parquet(path)
    return spark.read.schema(ddl).parquet(path)


def read_stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with the columns that its files really have, for checks of the schema itself."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def schema_of(name: str) -> str:
    return RAW_SCHEMAS[name]
