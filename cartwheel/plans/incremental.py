"""Incrementally maintained tables: keyed upserts of new data into versioned tables.

Every job here writes into a fresh folder under the shared folder and returns
the table as it stands after its last load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import incremental as inc
from cartwheel.operators import metrics
from cartwheel.plans.events import EventData
from cartwheel.plans.warehouse import Warehouse
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources import store
from cartwheel.sources.tables import read_table

UTC = dt.timezone.utc
log = logging.getLogger(__name__)
# Orders dated on or after this day arrive in the second load of the demo jobs.
SECOND_LOAD_FROM = dt.date(2025, 5, 1)


def materialized_fct(w: Warehouse, base: str) -> DataFrame:
    """The order fact written once and read back, so later loads reuse it."""
    return store.write_table(w.fct_orders, f"{base}/fct_orders")


def first_late_order(fct: DataFrame, from_date: dt.date = SECOND_LOAD_FROM):
    """Smallest order id among fact rows dated ``from_date`` or later (orders arrive by id)."""
    return fct.filter(F.col("order_date") >= F.lit(from_date)).agg(F.min("order_id").alias("c")).first()["c"]


def load_daily_revenue(table: store.VersionedTable, fct: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Recompute daily revenue for days after the table's last day and upsert on date_day.

    Days up to the mark keep their stored values (late orders for them are not
    counted) unless ``lookback_days`` reopens them. An empty or missing table
    loads everything.
    """
    target = table.read()
    lookback = dt.timedelta(days=lookback_days) if lookback_days else None
    new_rows = inc.high_water_filter(fct, "order_date", target, "date_day", lookback=lookback)
    delta = metrics.daily_revenue(new_rows).select(*metrics.DAILY_REVENUE_COLUMNS)
    return store.upsert(table, delta, ["date_day"], on_schema_change="fail")


def load_in_increments(fct: DataFrame, folder: str, lookback_days: int = 0) -> store.VersionedTable:
    """Daily revenue from the orders before the first order of May 2025, and then from all."""
    table = store.VersionedTable(fct.sparkSession, f"{folder}/daily_revenue")
    cut = first_late_order(fct)
    load_daily_revenue(table, fct if cut is None else fct.filter(F.col("order_id") < cut), lookback_days)
    load_daily_revenue(table, fct, lookback_days)
    return table


def loaded_daily_revenue(
    spark: SparkSession, tables_dir: str, lookback_days: int = 0
) -> tuple[store.VersionedTable, DataFrame]:
    """Daily revenue loaded in two increments, and the order fact that it was loaded from."""
    base = fresh_dir(spark, "daily_revenue_incremental")
    fct = materialized_fct(Warehouse(spark, tables_dir), base)
    return load_in_increments(fct, base, lookback_days), fct


def fact_and_loaded_revenue(spark: SparkSession, tables_dir: str, lookback_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """The order fact, and daily revenue loaded from it in two increments."""
    table, fct = loaded_daily_revenue(spark, tables_dir, lookback_days)
    return fct, table.read()


def daily_revenue_incremental(spark: SparkSession, tables_dir: str, lookback_days: int = 0) -> DataFrame:
    """Daily revenue loaded in two increments: orders before the first May 2025 order, then all."""
    return fact_and_loaded_revenue(spark, tables_dir, lookback_days)[1]


def load_customer_ltv(table: store.VersionedTable, fct: DataFrame, as_of: dt.date) -> DataFrame:
    """Recompute, from full history, customers with rows on or after the last calculation date.

    Both sides of the join hold one row per customer, however many orders a customer has.
    """
    mark = inc.high_water_mark(table.read(), "last_calculated_date")
    delta = metrics.customer_lifetime_value(fct, as_of).select(*metrics.LTV_COLUMNS)
    if mark is not None:
        changed = fct.filter(F.col("order_date") >= F.lit(mark)).select("customer_id").distinct()
        delta = delta.join(changed, "customer_id", "left_semi")
    return store.upsert(table, delta, ["customer_id"])


def late_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the revenue and orders the incrementally loaded daily table misses against a full rebuild."""
    fct, loaded = fact_and_loaded_revenue(spark, tables_dir)
    return metrics.revenue_drift(metrics.daily_revenue(fct), loaded)


def customer_ltv_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value loaded as of 2025-04-30, then updated as of 2025-06-01 for changed customers."""
    base = fresh_dir(spark, "customer_ltv_incremental")
    fct = materialized_fct(Warehouse(spark, tables_dir), base)
    table = store.VersionedTable(spark, f"{base}/customer_lifetime_value")
    cut = first_late_order(fct)
    first = fct if cut is None else fct.filter(F.col("order_id") < cut)
    load_customer_ltv(table, first, dt.date(2025, 4, 30))
    return load_customer_ltv(table, fct, dt.date(2025, 6, 1))


def customer_ltv_from_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value as of 2025-06-01 from stored totals per customer and day.

    Each load reads only the orders that are new, whatever their dates, and adds them to the totals. Repeating a load
    changes nothing; the second one is repeated here, as after a failure.
    """
    base = fresh_dir(spark, "customer_ltv_from_daily_totals")
    fct = materialized_fct(Warehouse(spark, tables_dir), base)
    cut = first_late_order(fct)
    is_new = F.lit(False) if cut is None else F.coalesce(F.col("order_id") >= cut, F.lit(False))
    days = store.CombiningTable(spark, f"{base}/customer_days", metrics.add_customer_days)
    for number, orders in enumerate((fct.filter(~is_new), fct.filter(is_new))):
        days.load(metrics.customer_days(orders), number)
    days.load(metrics.customer_days(fct.filter(is_new)), 1)
    return metrics.lifetime_value_of_days(days.read(), dt.date(2025, 6, 1))


REPLAY_FIRST_END = dt.date(2019, 1, 31)
REPLAY_LAST_END = dt.date(2025, 5, 31)


def windowed_ltv_runs(fct: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Lifetime value of every customer in every monthly run that sees any of its rows.

    Run r aggregates only rows dated from the previous run's calculation date
    to its own month end (the windowed incremental model). One aggregation
    computes all runs; rows on a month end count in two runs.
    """
    tagged = inc.runs_of_rows(fct, "order_date", ends)
    return metrics.customer_lifetime_value(tagged, F.col("run_end"), extra_keys=("run", "run_end"))


def customer_ltv_window_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the windowed lifetime-value model month by month.

    Every run's keyed delta is computed in one aggregation and the runs are
    upserted in run order in a single commit (a key keeps the row of the last
    run that holds it), which equals one upsert per run.
    """
    base = fresh_dir(spark, "customer_ltv_window_replay")
    fct = materialized_fct(Warehouse(spark, tables_dir), base)
    ends = inc.month_ends(REPLAY_FIRST_END, REPLAY_LAST_END)
    runs = windowed_ltv_runs(fct, ends).select(*metrics.LTV_COLUMNS, "run")
    table = store.VersionedTable(spark, f"{base}/customer_lifetime_value")
    return store.upsert_ordered(table, runs, ["customer_id"], "run")


def replay_runs_one_by_one(table: store.VersionedTable, runs: DataFrame, n_runs: int) -> DataFrame:
    """The same replay as separate commits, one keyed upsert per run (for audits and small data)."""
    current = None
    for r in range(1, n_runs + 1):
        delta = runs.filter(F.col("run") == r).select(*metrics.LTV_COLUMNS)
        current = store.upsert(table, delta, ["customer_id"])
    return current


HOURLY_FIRST_LOAD_BEFORE = dt.datetime(2025, 5, 16, tzinfo=UTC)
HOURLY_RELOAD_FROM = dt.datetime(2025, 5, 15, tzinfo=UTC)


def upsert_hours(
    table: store.VersionedTable, events: DataFrame, start: dt.datetime, end: dt.datetime
) -> tuple[DataFrame, int]:
    """Recompute hourly metrics for [start, end), upsert on hour; returns (table, hours processed)."""
    delta = em.hourly_metrics(events, start, end)
    hours = int((end - start).total_seconds() // 3600)
    return store.upsert(table, delta, ["hour"]), hours


def hourly_metrics_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """May 2025 hourly metrics from early arrivals, then hours from May 15 recomputed and upserted."""
    data = EventData(spark, tables_dir)
    base = fresh_dir(spark, "hourly_metrics_upsert")
    table = store.VersionedTable(spark, f"{base}/hourly_metrics")
    early = data.valid.filter(F.col("created_at") < F.lit(HOURLY_FIRST_LOAD_BEFORE))
    upsert_hours(table, early, em.DEFAULT_START, em.DEFAULT_END)
    result, hours = upsert_hours(table, data.valid, HOURLY_RELOAD_FROM, em.DEFAULT_END)
    log.info("hourly metrics upsert processed %d hours", hours)
    return result


CUSTOMER_ATTRS = ["email", "country", "customer_segment", "first_name", "last_name"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "customer_segment", "updated_at"]
SECOND_CHANGE_LOAD_FROM = dt.datetime(2024, 1, 1, tzinfo=UTC)


def current_customers(changes: DataFrame) -> DataFrame:
    """Latest attributes per customer: latest updated_at, then greatest attributes."""
    rows = changes.filter(F.col("updated_at").isNotNull())
    return inc.latest_per_key(rows, ["customer_id"], ["updated_at"], CUSTOMER_ATTRS).select(*CUSTOMER_COLUMNS)


def customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers: changes before 2024 loaded, later changes upserted on customer_id."""
    use_utc(spark)
    changes = read_table(spark, tables_dir, "customer_updates")
    base = fresh_dir(spark, "customer_upsert")
    table = store.VersionedTable(spark, f"{base}/customers")
    ts = F.col("updated_at")
    store.upsert(table, current_customers(changes.filter(ts < F.lit(SECOND_CHANGE_LOAD_FROM))), ["customer_id"])
    return store.upsert(table, current_customers(changes.filter(ts >= F.lit(SECOND_CHANGE_LOAD_FROM))), ["customer_id"])


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of customer attributes from the change feed, written as a table."""
    use_utc(spark)
    changes = read_table(spark, tables_dir, "customer_updates")
    history = inc.scd2_history(changes, "customer_id", "updated_at", CUSTOMER_ATTRS)
    cols = ["customer_id", "first_name", "last_name", "email", "country", "customer_segment", "valid_from", "valid_to", "is_current"]
    return store.write_table(history.select(*cols), f"{fresh_dir(spark, 'customer_history')}/history")


HISTORY_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "country", "customer_segment", "valid_from", "valid_to", "is_current"
]


def load_customer_history(table: store.VersionedTable, changes: DataFrame) -> DataFrame:
    """Merge a part of the change feed into the stored history; customers without changes keep their versions."""
    stored = table.read()
    args = changes, "customer_id", "updated_at", CUSTOMER_ATTRS
    renewed = inc.scd2_history(*args) if stored is None else inc.renewed_history(stored, *args)
    return store.upsert(table, renewed.select(*HISTORY_COLUMNS), ["customer_id"])


def orders_with_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the customer segment and country in force on the order date, written as a table.

    Later changes of a customer don't rewrite past revenue. The history is loaded in two parts, as a feed arrives.
    """
    use_utc(spark)
    base = fresh_dir(spark, "orders_with_customer_history")
    changes = read_table(spark, tables_dir, "customer_updates")
    history, recent = store.VersionedTable(spark, f"{base}/history"), F.col("updated_at") >= F.lit(SECOND_CHANGE_LOAD_FROM)
    load_customer_history(history, changes.filter(~recent))
    versions = load_customer_history(history, changes.filter(recent)).select(
        "customer_id",
        "valid_from",
        "is_current",
        F.lower(F.trim("customer_segment")).alias("customer_segment"),
        F.upper(F.trim("country")).alias("country_code"),
    )
    orders = Warehouse(spark, tables_dir).stg_orders.select(
        "order_id", "customer_id", "order_date", "order_status", "payment_method", "order_total", "is_completed"
    )
    attrs = ["customer_segment", "country_code", "valid_from", "is_current"]
    return store.write_table(inc.join_in_force(orders, versions, "customer_id", "order_date", attrs), f"{base}/orders")


def repair_daily_revenue(table: store.VersionedTable, fct: DataFrame) -> DataFrame:
    """Replace the days of the loaded table that differ from a full recomputation, and mark them as ``repaired``."""
    wanted = metrics.daily_revenue(fct).select(*metrics.DAILY_REVENUE_COLUMNS)
    stale, _ = table.stage(store.rows_out_of_date(table.read(), wanted))
    days = stale.select("date_day", F.lit(True).alias("repaired"))
    repaired = store.upsert(table, stale, ["date_day"]).join(days, "date_day", "left")
    return repaired.withColumn("repaired", F.coalesce("repaired", F.lit(False)))


def daily_revenue_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally loaded daily revenue after the days that late orders changed were replaced."""
    table, fct = loaded_daily_revenue(spark, tables_dir)
    return repair_daily_revenue(table, fct)


HIGH_WATER_DEMO_TARGET_END = dt.date(2025, 4, 30)


def high_water_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders newer than a loaded target's last order date (target: orders up to 2025-04-30)."""
    orders = Warehouse(spark, tables_dir).stg_orders
    target = orders.filter(F.col("order_date") <= F.lit(HIGH_WATER_DEMO_TARGET_END))
    return inc.high_water_filter(orders, "order_date", target, "order_date")


def reconcile(expected: DataFrame, expected_col: str, actual: DataFrame, actual_col: str, name: str, tolerance: float = 0.05) -> DataFrame:
    """Compare two totals in one aggregation: |expected - actual| / expected below ``tolerance``."""
    both = expected.select(F.col(expected_col).cast("decimal(38,2)").alias("e"), F.lit(None).cast("decimal(38,2)").alias("a")).unionByName(
        actual.select(F.lit(None).cast("decimal(38,2)").alias("e"), F.col(actual_col).cast("decimal(38,2)").alias("a"))
    )
    s = both.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("decimal(38,2)").alias("expected"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("decimal(38,2)").alias("actual"),
    )
    diff = F.when(F.col("expected") != 0, F.abs(F.col("expected") - F.col("actual")).cast("double") / F.col("expected").cast("double"))
    return s.select(
        F.lit(name).alias("check_name"), "expected", "actual", diff.alias("relative_difference"),
        F.lit("error").alias("severity"), F.coalesce(diff < tolerance, F.lit(False)).alias("passed"),
    )


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed fact revenue against the incrementally maintained daily revenue, within 5%."""
    return reconcile_revenue(*fact_and_loaded_revenue(spark, tables_dir))


def reconcile_revenue(fct: DataFrame, daily: DataFrame) -> DataFrame:
    """Completed revenue of the order fact against that of a daily table."""
    return reconcile(fct.filter(F.col("is_completed")), "order_total", daily, "total_revenue", "daily_revenue.reconcile")
