"""Reference SQL for the warehouse models, event aggregates and checks, for checking the Spark jobs against DuckDB.

Each query's SELECT lives in ``sql/<name>.sql`` (models and event aggregates
under ``operators``, checks and jobs under ``plans``) and names its inputs as
tables. ``reference_sql(name)`` chains the model and everything it reads into
one ``WITH`` query over the raw tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "sql", Path(__file__).parents[1] / "plans" / "sql"]

# What each model reads, besides raw tables.
MODEL_INPUTS = {
    "stg_customers": [],
    "stg_orders": [],
    "stg_products": [],
    "derive_order_items": ["stg_orders"],
    "customer_order_aggregates": ["stg_orders"],
    "int_customer_orders": ["stg_customers", "customer_order_aggregates"],
    "dim_customers": ["int_customer_orders"],
    "int_order_items": ["derive_order_items", "stg_products"],
    "int_order_items_real": ["stg_orders", "stg_products"],
    "order_item_totals": ["int_order_items"],
    "fct_orders": ["stg_orders", "dim_customers", "order_item_totals"],
    "customer_lifetime_value": ["fct_orders"],
    "daily_revenue": ["fct_orders"],
    "revenue_pivot": ["fct_orders"],
    "revenue_trends": ["daily_revenue"],
    "revenue_trends_calendar": ["daily_revenue"],
    "moving_average": ["fct_orders"],
    "period_growth": ["daily_revenue"],
    "valid_events": [],
    "enrich_events": ["valid_events"],
    "hourly_metrics": ["valid_events"],
    "product_metrics": ["valid_events"],
    "user_sessions": ["valid_events"],
    "product_interactions": ["valid_events"],
    "event_stats": ["valid_events"],
    "check_accepted_values": ["stg_orders"],
    "check_relationships": ["stg_orders", "stg_customers"],
    "check_regex": ["stg_customers"],
    "check_row_count": ["fct_orders"],
    "check_positive_order_amounts": ["fct_orders"],
    "check_high_value_has_orders": ["dim_customers", "fct_orders"],
    "check_pair_greater": ["hourly_metrics"],
    "check_revenue_sanity": ["hourly_metrics"],
    "validate_events": [],
    "split_valid_events": ["validate_events"],
    "validation_summary": ["validate_events"],
    "validation_error_counts": ["validate_events"],
    "high_water_filter": ["stg_orders"],
    "stamp_lineage": ["stg_orders"],
    "customer_aggregation_job": ["stg_customers"],
    "order_enrichment_job": ["stg_orders", "stg_products"],
    "daily_revenue_incremental": ["fct_orders"],
    "reconcile_totals": ["fct_orders", "daily_revenue_incremental"],
    "customer_ltv_incremental": ["fct_orders"],
    "customer_ltv_window_replay": ["fct_orders"],
    "parse_event_payloads": [],
    "payload_events": ["parse_event_payloads"],
    "event_stream_ingest": ["payload_events"],
    "event_batch_ingest": ["payload_events"],
    "incremental_event_processor": ["valid_events"],
    "check_hourly_completeness": ["incremental_event_processor"],
    "hourly_metrics_upsert": ["valid_events"],
    "append_events": ["valid_events"],
    "load_seed_csv": [],
    "event_processing_job": ["enrich_events", "user_sessions", "product_interactions", "product_metrics", "hourly_metrics"],
    "staging_suite": ["stg_customers", "stg_orders", "stg_products"],
    "intermediate_suite": ["int_customer_orders", "int_order_items"],
    "marts_suite": ["dim_customers", "fct_orders", "customer_lifetime_value", "daily_revenue"],
    "raw_events_suite": [],
    "hourly_metrics_suite": ["hourly_metrics"],
    "store_failures": ["staging_suite"],
    "warehouse_quality_gate": ["staging_suite", "intermediate_suite", "marts_suite"],
    "event_quality_gate": ["raw_events_suite", "hourly_metrics_suite"],
    "customer_segment_summary": ["int_customer_orders"],
    "order_cohort_retention": ["stg_orders"],
    "conversion_funnel": ["enrich_events"],
    "late_order_revenue": ["daily_revenue", "daily_revenue_incremental"],
    "nightly_warehouse_build": [
        "stg_customers", "stg_orders", "stg_products", "int_customer_orders", "int_order_items", "dim_customers",
        "fct_orders", "customer_lifetime_value", "daily_revenue",
    ],
}


def model_sql(name: str) -> str:
    path = next(d / f"{name}.sql" for d in SQL_DIRS if (d / f"{name}.sql").exists())
    text = path.read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in MODEL_INPUTS.get(name, []):
        _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str, columns: list[str] | None = None) -> str:
    """One DuckDB query computing ``name`` from the raw tables (optionally only ``columns``)."""
    if columns:
        return f"SELECT {', '.join(columns)} FROM (\n{reference_sql(name)}\n)"
    chain = _ordered(name, [])
    ctes = ",\n".join(f"{m} AS (\n{model_sql(m)}\n)" for m in chain[:-1])
    body = model_sql(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
