"""Data-quality checks and suites over the warehouse and event tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.rules import EMAIL_PATTERN
from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.operators import quality as q
from cartwheel.operators.declared_checks import judge_declarations
from cartwheel.operators.staging import CUSTOMER_SEGMENTS, ORDER_STATUSES
from cartwheel.plans.events import DEFAULT_CHECK_TIME, EventData, all_hours
from cartwheel.plans.warehouse import COSTLY_MODELS, Warehouse, WrittenWarehouse
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources.tables import read_stored_table, read_table

STANDARD = q.SUMMARY_COLUMNS


def _standard(df: DataFrame) -> DataFrame:
    return df.select(*STANDARD)


# Single checks.


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_events.event_id has no NULLs."""
    events = read_table(spark, tables_dir, "raw_events")
    return _standard(q.summarize(events, [q.not_null("raw_events", "event_id")]))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No non-NULL raw_events.event_id occurs twice."""
    events = read_table(spark, tables_dir, "raw_events")
    return q.key_summary(events, q.unique("raw_events", "event_id")).select(
        "check_name", "rows_checked", "rows_failed", "duplicate_values", "severity", "passed"
    )


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_id, line_number) of order_lines is unique."""
    lines = read_table(spark, tables_dir, "order_lines")
    return q.key_summary(lines, q.unique_combination("order_lines", ["order_id", "line_number"])).select(
        "check_name", "rows_checked", "rows_failed", "duplicate_values", "severity", "passed"
    )


def accepted_values_report(df: DataFrame, rule: q.RowRule, col: str) -> DataFrame:
    """A summary row plus the distinct values outside the set, sorted by code point.

    Rows are first counted per distinct value (combined map-side), so the final
    one-row aggregate only gathers distinct outside values.
    """
    per_value = df.groupBy(
        F.col(col).alias("v"), rule.checked.alias("chk"), (rule.checked & rule.failed).alias("bad")
    ).agg(F.count(F.lit(1)).alias("n"))
    checked = F.coalesce(F.sum(F.when(F.col("chk"), F.col("n"))), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("bigint")
    return per_value.agg(
        F.lit(rule.name).alias("check_name"),
        checked.alias("rows_checked"),
        failed.alias("rows_failed"),
        F.array_sort(F.collect_list(F.when(F.col("bad"), F.col("v")))).alias("unexpected_values"),
        F.lit(rule.severity).alias("severity"),
        (failed == 0).alias("passed"),
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stg_orders.order_status is one of the accepted statuses."""
    orders = Warehouse(spark, tables_dir).stg_orders
    rule = q.accepted_values("stg_orders", "order_status", ORDER_STATUSES)
    return accepted_values_report(orders, rule, "order_status").select(
        "check_name", "rows_checked", "rows_failed", "unexpected_values", "severity", "passed"
    )


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stg_orders.customer_id has a stg_customers row."""
    w = Warehouse(spark, tables_dir)
    rule = q.relationships("stg_orders", "customer_id", w.stg_customers, "customer_id")
    return q.parent_summary(w.stg_orders, rule).select(
        "check_name", "rows_checked", "rows_failed", "orphan_keys", "severity", "passed"
    )


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event price from 0 to 100,000 for at least 99% of priced events."""
    events = read_table(spark, tables_dir, "raw_events")
    s = q.summarize(events, [q.between("raw_events", "price", 0, 100000, mostly=0.99)])
    return s.select(
        "check_name", "rows_checked", "rows_failed",
        F.when(F.col("rows_checked") == 0, F.lit(1.0))
        .otherwise((F.col("rows_checked") - F.col("rows_failed")) / F.col("rows_checked"))
        .alias("pass_fraction"),
        "severity", "passed",
    )


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stg_customers.email is email-shaped."""
    customers = Warehouse(spark, tables_dir).stg_customers
    return _standard(q.summarize(customers, [q.regex("stg_customers", "email", EMAIL_PATTERN)]))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_events.country has exactly two characters."""
    events = read_table(spark, tables_dir, "raw_events")
    return _standard(q.summarize(events, [q.length("raw_events", "country", 2)]))


def check_pair_greater(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly events are at least purchases and at least unique users."""
    hourly = em.hourly_metrics(EventData(spark, tables_dir).valid)
    rules = [
        q.pair_greater("hourly_metrics", "total_events", "purchases"),
        q.pair_greater("hourly_metrics", "total_events", "unique_users"),
    ]
    return _standard(q.summarize(hourly, rules))


RAW_EVENT_COLUMNS = ["event_id", "timestamp", "event_type", "session_id", "user_id", "price", "quantity", "country"]


def check_columns_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected raw_events columns are in its schema (no rows are read)."""
    events = read_stored_table(spark, tables_dir, "raw_events")
    rules = [q.column_exists("raw_events", c) for c in RAW_EVENT_COLUMNS]
    s = q.column_summaries(spark, events, rules, list(range(len(rules))))
    return s.select("check_name", F.col("passed").alias("present"), "severity", "passed")


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact holds 10 to 100,000,000 rows."""
    fct = Warehouse(spark, tables_dir).fct_orders
    return _standard(q.summarize(fct, [q.row_count("fct_orders", 10, 100_000_000)]))


def check_is_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line quantities are even (a custom generic check)."""
    lines = read_table(spark, tables_dir, "order_lines")
    return _standard(q.summarize(lines, [q.is_even("order_lines", "quantity")]))


def positive_order_amounts() -> q.RowRule:
    return q.RowRule("fct_orders.positive_order_amounts", F.col("is_completed"), F.col("order_total") <= 0)


def check_positive_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders of the fact have a positive total."""
    return _standard(q.summarize(Warehouse(spark, tables_dir).fct_orders, [positive_order_amounts()]))


def check_high_value_has_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every high-value customer of the dimension has an order in the fact."""
    w = Warehouse(spark, tables_dir)
    high = w.dim_customers.filter(F.col("is_high_value"))
    with_orders = w.fct_orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    flagged = high.join(with_orders.withColumn("_has", F.lit(True)), "customer_id", "left")
    return flagged.agg(
        F.lit("dim_customers.high_value_has_orders").alias("check_name"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col("_has").isNull()).alias("rows_failed"),
        F.lit(q.ERROR).alias("severity"),
    ).withColumn("passed", F.col("rows_failed") == 0)


def check_timestamp_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_CHECK_TIME) -> DataFrame:
    """Events not after the check time + 1 h (error) and not before it - 365 days (warning)."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "raw_events")
    ts = F.col("timestamp")
    rules = [
        q.RowRule("raw_events.timestamp.not_future", ts.isNotNull(), ts > F.lit(as_of) + F.expr("INTERVAL 1 HOUR")),
        q.RowRule(
            "raw_events.timestamp.not_stale", ts.isNotNull(), ts < F.lit(as_of) - F.expr("INTERVAL 365 DAYS"),
            q.WARNING,
        ),
    ]
    return _standard(q.summarize(events, rules))


def check_purchase_completeness(spark: SparkSession, tables_dir: str, max_share: float = 0.01) -> DataFrame:
    """Fewer than 1% of purchases lack a product or a price."""
    events = read_table(spark, tables_dir, "raw_events")
    purchase = F.col("event_type") == "purchase"
    incomplete = F.col("product_id").isNull() | F.col("price").isNull()
    s = events.agg(F.count_if(purchase).alias("rows_checked"), F.count_if(purchase & incomplete).alias("rows_failed"))
    rate = F.try_divide(F.col("rows_failed").cast("double"), F.col("rows_checked"))
    return s.select(
        F.lit("raw_events.purchase_completeness").alias("check_name"),
        "rows_checked", "rows_failed",
        rate.alias("failure_rate"),
        F.lit(q.ERROR).alias("severity"),
        F.coalesce(rate < max_share, F.lit(True)).alias("passed"),
    )


def check_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_CHECK_TIME, hours: float = 24
) -> DataFrame:
    """The newest ingested event is at most 24 hours old at the check time (warning)."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "raw_events")
    s = events.agg(F.count(F.lit(1)).alias("rows_checked"), F.max("created_at").alias("newest"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest")) / F.lit(3_600_000_000.0)
    return s.select(
        F.lit("raw_events.created_at.freshness").alias("check_name"),
        "rows_checked", "newest", age.alias("age_hours"),
        F.lit(q.WARNING).alias("severity"),
        F.coalesce(age <= hours, F.lit(False)).alias("passed"),
    )


def check_ingest_latency(
    spark: SparkSession, tables_dir: str, seconds: int = 300, share: float = 0.95
) -> DataFrame:
    """At least 95% of events are ingested within 5 minutes of their event time (warning)."""
    events = read_table(spark, tables_dir, "raw_events")
    ts = F.col("timestamp")
    late = (F.unix_micros("created_at") - F.unix_micros(ts)) > seconds * 1_000_000
    s = events.agg(F.count_if(ts.isNotNull()).alias("rows_checked"), F.count_if(ts.isNotNull() & late).alias("rows_failed"))
    on_time = F.try_divide((F.col("rows_checked") - F.col("rows_failed")).cast("double"), F.col("rows_checked"))
    return s.select(
        F.lit("raw_events.ingest_latency").alias("check_name"),
        "rows_checked", "rows_failed", on_time.alias("on_time_share"),
        F.lit(q.WARNING).alias("severity"),
        F.coalesce(on_time >= share, F.lit(False)).alias("passed"),
    )


def check_session_consistency(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Fewer than five sessions carry more than one distinct user."""
    events = read_table(spark, tables_dir, "raw_events")
    per_session = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return per_session.agg(
        F.lit("raw_events.session_consistency").alias("check_name"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col("users") > 1).alias("rows_failed"),
        F.lit(q.ERROR).alias("severity"),
    ).withColumn("passed", F.col("rows_failed") < limit)


def hourly_completeness(hourly: DataFrame, share: float = 0.9) -> DataFrame:
    """Share of hours present between the first and last hour of an hourly table."""
    s = hourly.agg(F.count(F.lit(1)).alias("rows_checked"), F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    expected = F.coalesce(
        ((F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(3_600_000_000)).cast("bigint") + 1, F.lit(0).cast("bigint")
    )
    completeness = F.when(expected > 0, F.col("rows_checked") / expected)
    return s.select(
        F.lit("hourly_metrics.completeness").alias("check_name"),
        "rows_checked",
        expected.alias("expected_hours"),
        (expected - F.col("rows_checked")).alias("missing_hours"),
        completeness.alias("completeness"),
        F.lit(q.WARNING).alias("severity"),
        F.coalesce(completeness > share, F.lit(True)).alias("passed"),
    )


def check_hourly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics of all valid events cover over 90% of the hours in their span."""
    return hourly_completeness(all_hours(spark, tables_dir))


def check_revenue_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No negative hourly revenue (error); none above 1,000,000 (warning)."""
    hourly = em.hourly_metrics(EventData(spark, tables_dir).valid)
    rev = F.col("total_revenue")
    rules = [
        q.RowRule("hourly_metrics.total_revenue.not_negative", rev.isNotNull(), rev < 0),
        q.RowRule("hourly_metrics.total_revenue.plausible", rev.isNotNull(), rev > 1_000_000, q.WARNING),
    ]
    return _standard(q.summarize(hourly, rules))


# Suites.


def staging_suite_checks(w: Warehouse) -> list[q.TableChecks]:
    return [
        q.TableChecks("stg_customers", w.stg_customers, [
            q.not_null("stg_customers", "customer_id"),
            q.unique("stg_customers", "customer_id"),
            q.not_null("stg_customers", "email"),
            q.regex("stg_customers", "email", EMAIL_PATTERN),
            q.not_null("stg_customers", "signup_date"),
            q.between("stg_customers", "signup_date", dt.date(2020, 1, 1), w.as_of),
            q.accepted_values("stg_customers", "customer_segment", CUSTOMER_SEGMENTS),
        ]),
        q.TableChecks("stg_orders", w.stg_orders, [
            q.not_null("stg_orders", "order_id"),
            q.unique("stg_orders", "order_id"),
            q.not_null("stg_orders", "customer_id"),
            q.relationships("stg_orders", "customer_id", w.stg_customers, "customer_id"),
            q.not_null("stg_orders", "order_total"),
            q.between("stg_orders", "order_total", 0, 1_000_000),
            q.accepted_values("stg_orders", "order_status", ORDER_STATUSES),
        ]),
        q.TableChecks("stg_products", w.stg_products, [
            q.not_null("stg_products", "product_id"),
            q.unique("stg_products", "product_id"),
            q.not_null("stg_products", "unit_price"),
            q.between("stg_products", "unit_price", 0, None),
            q.between("stg_products", "profit_margin_percentage", 0, 100),
        ]),
    ]


def intermediate_suite_checks(w: Warehouse) -> list[q.TableChecks]:
    return [
        q.TableChecks("int_customer_orders", w.int_customer_orders, [
            q.not_null("int_customer_orders", "customer_id"),
            q.unique("int_customer_orders", "customer_id"),
            q.between("int_customer_orders", "lifetime_value", 0, None),
            q.between("int_customer_orders", "return_rate", 0, 1),
        ]),
        q.TableChecks("int_order_items", w.int_order_items, [
            q.not_null("int_order_items", "order_id"),
            q.not_null("int_order_items", "product_id"),
        ]),
    ]


def marts_suite_checks(w: Warehouse) -> list[q.TableChecks]:
    return marts_checks(w.dim_customers, w.fct_orders, w.customer_lifetime_value, w.daily_revenue)


def marts_checks(dim: DataFrame, fct: DataFrame, ltv: DataFrame, daily: DataFrame) -> list[q.TableChecks]:
    """The mart suite over given dimension, fact and metric tables."""
    return [
        q.TableChecks("dim_customers", dim, [
            q.not_null("dim_customers", "customer_key"),
            q.unique("dim_customers", "customer_key"),
            q.not_null("dim_customers", "customer_id"),
            q.unique("dim_customers", "customer_id"),
            q.unique_combination("dim_customers", ["customer_id"]),
            q.not_null("dim_customers", "lifetime_value"),
            q.between("dim_customers", "lifetime_value", 0, None),
        ]),
        q.TableChecks("fct_orders", fct, [
            q.not_null("fct_orders", "order_key"),
            q.unique("fct_orders", "order_key"),
            q.not_null("fct_orders", "order_id"),
            q.unique("fct_orders", "order_id"),
            q.not_null("fct_orders", "customer_key"),
            q.relationships("fct_orders", "customer_key", dim, "customer_key"),
            q.not_null("fct_orders", "order_total"),
            q.between("fct_orders", "order_total", 0, None),
        ]),
        q.TableChecks("customer_lifetime_value", ltv, [
            q.not_null("customer_lifetime_value", "customer_id"),
            q.unique("customer_lifetime_value", "customer_id"),
            q.not_null("customer_lifetime_value", "total_revenue"),
        ]),
        q.TableChecks("daily_revenue", daily, [
            q.not_null("daily_revenue", "date_day"),
            q.unique("daily_revenue", "date_day"),
            q.not_null("daily_revenue", "total_revenue"),
        ]),
    ]


def business_checks(dim: DataFrame, fct: DataFrame) -> list[q.TableChecks]:
    """Rules across columns and tables: completed orders bring money, and high-value customers have orders."""
    high_value = dim.filter(F.col("is_high_value")).select("customer_id", "full_name", "lifetime_value")
    without_orders = high_value.join(fct.select("customer_id").distinct(), "customer_id", "left_anti")
    return [
        q.TableChecks("fct_orders_business", fct, [positive_order_amounts()]),
        q.TableChecks("dim_customers_business", dim, [
            q.QueryRule("dim_customers.high_value_has_orders", without_orders),
        ]),
    ]


def raw_events_suite_checks(events: DataFrame, stored: DataFrame) -> list[q.TableChecks]:
    """``stored`` has the columns of the files themselves, ``events`` the declared ones."""
    t = "raw_events"
    return [
        q.TableChecks(t, stored, [q.column_exists(t, "event_id"), q.column_exists(t, "timestamp")]),
        q.TableChecks(t, events, [
            q.not_null(t, "event_id"),
            q.unique(t, "event_id"),
            q.not_null(t, "timestamp"),
            q.accepted_values(t, "event_type", ev.EVENT_TYPES),
            q.between(t, "price", 0, 100_000, mostly=0.99),
            q.between(t, "quantity", 1, 100, mostly=0.99),
            q.length(t, "country", 2),
        ])
    ]


def hourly_metrics_suite_checks(hourly: DataFrame) -> list[q.TableChecks]:
    t = "hourly_metrics"
    return [
        q.TableChecks(t, hourly, [
            q.row_count(t, 1, 100_000_000),
            q.not_null(t, "hour"),
            q.between(t, "total_events", 0, 1_000_000),
            q.between(t, "unique_users", 0, 100_000),
            q.between(t, "total_revenue", 0, 10_000_000),
            q.between(t, "avg_session_duration", 0, 86_400),
            q.pair_greater(t, "total_events", "purchases"),
            q.pair_greater(t, "total_events", "unique_users"),
        ])
    ]


def _suite(checks: list[q.TableChecks]) -> DataFrame:
    return q.run_suite(checks).orderBy("position").select(*STANDARD)


def staging_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column tests of the three staging models: one summary row per check."""
    return _suite(staging_suite_checks(Warehouse(spark, tables_dir)))


def intermediate_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column tests of the intermediate customer-orders and order-items models."""
    return _suite(intermediate_suite_checks(WrittenWarehouse(spark, tables_dir, fresh_dir(spark, "intermediate_suite"))))


def marts_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column tests of the dimension, fact and metric tables."""
    w = WrittenWarehouse(spark, tables_dir, fresh_dir(spark, "marts_suite"), only=COSTLY_MODELS)
    return _suite(marts_suite_checks(w))


def raw_events_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-event expectation suite."""
    return _suite(raw_events_suite_checks(*(read(spark, tables_dir, "raw_events") for read in (read_table, read_stored_table))))


def _expect(kind: str, **kwargs) -> dict:
    return {"expectation_type": kind, "kwargs": kwargs}


_QUANTITY_BETWEEN = _expect("expect_column_values_to_be_between", column="quantity", min_value=1, max_value=100, mostly=0.99)
#: Checks of raw events as a JSON file holds them. The last two don't fit the table, as happens when suites are
#: written for another table or nested by mistake; they are reported as rejected.
DECLARED_EVENT_CHECKS = json.dumps([
    _expect("expect_column_values_to_not_be_null", column="timestamp"),
    _expect("expect_column_values_to_be_in_set", column="event_type", value_set=ev.EVENT_TYPES),
    _QUANTITY_BETWEEN,
    _expect("expect_column_value_lengths_to_equal", column="country", value=2),
    _expect("expect_column_values_to_be_between", column="total_events", min_value=0, max_value=1_000_000),
    _expect("expect_column_values_to_be_between", column=_QUANTITY_BETWEEN),
])


def declared_event_suite(spark: SparkSession, tables_dir: str, declarations: str = DECLARED_EVENT_CHECKS) -> DataFrame:
    """Checks of raw events declared in JSON, each judged by itself; malformed ones are reported, not skipped."""
    return judge_declarations(read_table(spark, tables_dir, "raw_events"), "raw_events", json.loads(declarations))


def hourly_metrics_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly-metrics expectation suite over May 2025."""
    return _suite(hourly_metrics_suite_checks(em.hourly_metrics(EventData(spark, tables_dir).valid)))
