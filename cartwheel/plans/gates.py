"""Quality gates: run check suites, store failing rows, report pass rates, fail on errors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import quality as q
from cartwheel.plans import checks, incremental
from cartwheel.plans.events import EventData
from cartwheel.plans.warehouse import COSTLY_MODELS, WrittenWarehouse
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources import store
from cartwheel.sources.tables import read_stored_table, read_table


def run_gate(suites: dict[str, list[q.TableChecks]], failures_dir: str, results_dir: str, enforce: bool = True) -> DataFrame:
    """Run each suite, store failing rows, and report per suite.

    The check results are written once and the report and the gate decision
    are read from them. With ``enforce`` a failed error-level check raises
    ``QualityGateError`` after the rows are stored.
    """
    report = None
    failed: list[str] = []
    for name, suite in suites.items():
        q.store_failures(suite, f"{failures_dir}/{name}")
        results = store.write_table(q.run_suite(suite), f"{results_dir}/{name}")
        failed += q.failed_errors(results)
        part = q.suite_report(results, name)
        report = part if report is None else report.unionByName(part)
    if enforce and failed:
        raise q.QualityGateError(failed)
    return report


def warehouse_gate(spark: SparkSession, tables_dir: str, output: str, enforce: bool = True) -> DataFrame:
    """The three warehouse suites over models written once under ``output``."""
    w = WrittenWarehouse(spark, tables_dir, f"{output}/models")
    suites = {
        "staging_suite": checks.staging_suite_checks(w),
        "intermediate_suite": checks.intermediate_suite_checks(w),
        "marts_suite": checks.marts_suite_checks(w),
    }
    return run_gate(suites, f"{output}/failures", f"{output}/results", enforce)


def event_gate(spark: SparkSession, tables_dir: str, output: str, enforce: bool = True) -> DataFrame:
    events = read_table(spark, tables_dir, "raw_events")
    hourly = store.write_table(em.hourly_metrics(EventData(spark, tables_dir).valid), f"{output}/models/hourly_metrics")
    suites = {
        "raw_events_suite": checks.raw_events_suite_checks(events, read_stored_table(spark, tables_dir, "raw_events")),
        "hourly_metrics_suite": checks.hourly_metrics_suite_checks(hourly),
    }
    return run_gate(suites, f"{output}/failures", f"{output}/results", enforce)


def warehouse_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rates of the staging, intermediate and mart suites; failing rows stored.

    Reports without raising; ``warehouse_gate(..., enforce=True)`` is the
    blocking form a scheduled run uses.
    """
    return warehouse_gate(spark, tables_dir, fresh_dir(spark, "warehouse_quality_gate"), enforce=False)


def event_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rates of the raw-event and hourly-metrics suites; failing rows stored (reports without raising)."""
    return event_gate(spark, tables_dir, fresh_dir(spark, "event_quality_gate"), enforce=False)


def store_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating rows of every failing staging check, one folder per check; rows stored per check."""
    base = fresh_dir(spark, "store_failures")
    suite = checks.staging_suite_checks(WrittenWarehouse(spark, tables_dir, f"{base}/models"))
    return q.store_failures(suite, f"{base}/failures")


GATE_COLUMNS = ["check_name", "rows_failed", "severity", "passed"]


def custom_gate(
    spark: SparkSession, tables_dir: str, output: str, tests: Sequence[q.QueryRule] = (), enforce: bool = True
) -> DataFrame:
    """The checks that go beyond single columns, and any further ``tests``, given as queries for violating rows.

    Violating rows and the results are stored first. With ``enforce``, a failed error-level check then raises
    ``QualityGateError``, which stops a build.
    """
    w = WrittenWarehouse(spark, tables_dir, f"{output}/models", only=COSTLY_MODELS)
    dim, fct = w.dim_customers, w.fct_orders
    free_form = [*checks.business_checks(dim, fct), *([q.TableChecks("further_tests", fct, list(tests))] if tests else [])]
    q.store_failures(free_form, f"{output}/failures")
    counted = [*free_form, q.TableChecks("fct_orders", fct, [q.row_count("fct_orders", 10, 100_000_000)])]
    daily = incremental.load_in_increments(fct, f"{output}/models").read()
    totals = incremental.reconcile_revenue(fct, daily).withColumn("rows_failed", (~F.col("passed")).cast("long"))
    results = q.run_suite(counted).select(*GATE_COLUMNS).unionByName(totals.select(*GATE_COLUMNS))
    results = store.write_table(results, f"{output}/results")
    if enforce and (failed := q.failed_errors(results)):
        raise q.QualityGateError(failed)
    return results


def custom_checks_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled totals, row count, positive amounts and high-value customers with orders (reports without raising)."""
    return custom_gate(spark, tables_dir, fresh_dir(spark, "custom_checks_gate"), enforce=False)


#: The time of a source's rows, in SQL. Orders are dated, so one counts as placed when its day ends.
SOURCE_TIMES = {
    "raw_orders": "CAST(date_add(order_date, 1) AS timestamp)",
    "customer_updates": "updated_at",
    "raw_events": "created_at",
    "event_payloads": "received_at",
}
NIGHTLY_START = dt.datetime(2025, 6, 1, 2, tzinfo=dt.timezone.utc)
MOST_HOURS = 24


def source_gate(
    spark: SparkSession, tables_dir: str, results_dir: str, as_of: dt.datetime, needed: Collection[str] = (), limit: float = MOST_HOURS
) -> DataFrame:
    """How old the newest row of each source is at ``as_of``; later times are ignored, as they would hide stale data.

    The result is stored. If one of the ``needed`` sources, those that a build is about to read, is older than ``limit``
    hours, ``QualityGateError`` is raised then. Call it before the build, which so writes nothing.
    """
    use_utc(spark)
    now = F.lit(as_of)
    ages = None
    for source, time in SOURCE_TIMES.items():
        times = read_table(spark, tables_dir, source).select(F.expr(time).alias("time")).filter(F.col("time") <= now)
        newest = times.agg(F.lit(source).alias("source"), F.max("time").alias("newest"))
        ages = newest if ages is None else ages.unionByName(newest)
    age = (F.unix_micros(now) - F.unix_micros("newest")) / 3_600_000_000
    result = ages.withColumn("age_hours", age).withColumn("is_fresh", F.coalesce(F.col("age_hours") <= limit, F.lit(False)))
    result = store.write_table(result, results_dir)
    stale = [r.source for r in result.filter("NOT is_fresh").collect() if r.source in needed]
    if stale:
        raise q.QualityGateError([f"{source}.freshness" for source in sorted(stale)])
    return result


def source_freshness_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age of every source at the start of the nightly build (reports without raising)."""
    return source_gate(spark, tables_dir, f"{fresh_dir(spark, 'source_freshness')}/results", NIGHTLY_START)
