"""The nightly warehouse build: nine models in dependency order, checks, audit rows and run cost.

Every model is written once and read by the models after it. Staging and
intermediate models are also published as temporary views, the dimension and
fact are rebuilt tables, and the two metric tables are upserted incrementally.
Each model's row count is taken while it is written. Every model gets an audit row
in the run log, so a failed run can resume from the model that failed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import quality as q
from cartwheel.operators import runs
from cartwheel.plans import checks
from cartwheel.plans.incremental import load_customer_ltv, load_daily_revenue
from cartwheel.plans.warehouse import DEFAULT_AS_OF, WrittenWarehouse
from cartwheel.session import fresh_dir
from cartwheel.sources import store
from cartwheel.sources.files import RunLock, matching
from cartwheel.sources.tables import read_table

MODELS = [
    "stg_customers", "stg_orders", "stg_products", "int_customer_orders", "int_order_items", "dim_customers",
    "fct_orders", "customer_lifetime_value", "daily_revenue",
]
VIEWS = {"stg_customers", "stg_orders", "stg_products", "int_customer_orders", "int_order_items"}
INCREMENTAL = {"customer_lifetime_value", "daily_revenue"}

DEFAULT_RUN_ID = "run-0001"
SOURCE_FRESHNESS_HOURS = 24
log = logging.getLogger(__name__)


class BuildStopped(RuntimeError):
    """The build stopped before a model (on request or because the model failed)."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class NightlyBuild:
    """Builds the warehouse at ``warehouse_dir`` from the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse_dir: str, run_log: str,
                 as_of: dt.date = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID):
        self.spark = spark
        self.tables_dir = tables_dir
        self.dir = warehouse_dir.rstrip("/")
        self.w = WrittenWarehouse(spark, tables_dir, warehouse_dir, as_of)
        self.run_log = run_log
        self.as_of = as_of
        self.run_id = run_id
        self.results: list[runs.ModelRun] = []

    def table(self, model: str) -> DataFrame:
        """The current rows of a model that the build maintains."""
        return self.w.table(model).read()

    def _build(self, model: str) -> int:
        if model == "customer_lifetime_value":
            return load_customer_ltv(self.w.table(model), self.w.fct_orders, self.as_of).count()
        if model == "daily_revenue":
            return load_daily_revenue(self.w.table(model), self.w.fct_orders).count()
        self._publish(model, getattr(self.w, model))
        return self.w.rows[model]

    def _publish(self, model: str, rows: DataFrame) -> None:
        if model in VIEWS:
            store.materialize(rows, model, "view")

    def _reuse(self, model: str) -> None:
        """Let later models read what an earlier attempt of this run has written."""
        if model not in INCREMENTAL:
            setattr(self.w, model, self.table(model))
            self._publish(model, getattr(self.w, model))

    def finished_models(self) -> set[str]:
        """Models of this run id that the run log records as finished."""
        log = self._log()
        if log is None:
            return set()
        rows = log.filter((F.col("run_id") == self.run_id) & (F.lower("status") == "success")).select("model_name")
        return {r.model_name for r in rows.distinct().collect()}

    def _log(self) -> DataFrame | None:
        if not matching(self.spark, self.run_log):
            return None
        return store.read_store(self.spark, self.run_log, runs.RUN_LOG_SCHEMA_COLUMNS)

    def _audit(self, entries: list[runs.ModelRun]) -> None:
        store.append(runs.audit_rows(self.spark, entries), self.run_log, self.run_id)

    # Steps.

    def check_source_freshness(self) -> DataFrame:
        """Newest order date against the build date."""
        orders = read_table(self.spark, self.tables_dir, "raw_orders")
        newest = F.max("order_date")
        age = F.datediff(F.lit(self.as_of), newest) * 24
        return orders.agg(
            F.lit("raw_orders.order_date.freshness").alias("check_name"), newest.alias("newest"),
            age.alias("age_hours"), F.coalesce(age <= SOURCE_FRESHNESS_HOURS, F.lit(False)).alias("passed"),
        )

    def run_models(self, stop_before: str | None = None, skip: set[str] = frozenset()) -> list[runs.ModelRun]:
        """Build every model in order, one audit row each; models in ``skip`` are reused.

        ``stop_before`` ends the run (``BuildStopped``) before that model, as a
        failure would; the audit rows of finished models are kept.
        """
        done: list[runs.ModelRun] = []
        try:
            for model in MODELS:
                if model in skip:
                    self._reuse(model)
                    continue
                if model == stop_before:
                    self._audit([runs.ModelRun(self.run_id, model, _now(), None, None, "error")])
                    raise BuildStopped(f"stopped before {model}")
                started = _now()
                try:
                    n = self._build(model)
                except Exception:
                    self._audit([runs.ModelRun(self.run_id, model, started, _now(), None, "error")])
                    raise
                entry = runs.ModelRun(self.run_id, model, started, _now(), n, "success")
                self._audit([entry])
                done.append(entry)
        finally:
            self.results.extend(done)
        return done

    def suites(self) -> list[q.TableChecks]:
        """Staging, mart and business checks on what this build wrote."""
        dim, fct = self.table("dim_customers"), self.table("fct_orders")
        marts = checks.marts_checks(dim, fct, self.table("customer_lifetime_value"), self.table("daily_revenue"))
        return checks.staging_suite_checks(self.w) + marts + checks.business_checks(dim, fct)

    def run_checks(self) -> DataFrame:
        suite = self.suites()
        results = store.write_table(q.run_suite(suite), f"{self.dir}/check_results/run_id={self.run_id}")
        q.store_failures(suite, f"{self.dir}/check_failures")
        return results

    def record_run_cost(self) -> DataFrame:
        log = store.read_store(self.spark, self.run_log, runs.RUN_LOG_SCHEMA_COLUMNS)
        metrics = runs.run_metrics(log.filter(F.col("run_id") == self.run_id))
        return store.write_table(metrics, f"{self.dir}/run_costs/run_id={self.run_id}")

    def model_counts(self) -> DataFrame:
        """(model_name, row_count) of this run's audit rows, read back from the run log."""
        log = store.read_store(self.spark, self.run_log, runs.RUN_LOG_SCHEMA_COLUMNS)
        latest = log.filter((F.col("run_id") == self.run_id) & (F.col("status") == "success"))
        return latest.groupBy("model_name").agg(
            F.max_by("rows_affected", "run_completed_at").alias("row_count")
        )


def seed_run_log(spark: SparkSession, tables_dir: str, run_log: str) -> None:
    """Start a run log from the existing log table."""
    store.append(read_table(spark, tables_dir, "model_runs"), run_log, "existing")


def run_nightly_build(spark: SparkSession, tables_dir: str, warehouse_dir: str, run_log: str,
                      as_of: dt.date = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID,
                      stop_before: str | None = None, resume: bool = False,
                      stop_when_stale: bool = False) -> NightlyBuild:
    """One nightly run; with ``resume`` the models this run id already finished are reused, and its lock if it was killed.

    Orders that are not fresh are logged as a warning, or with
    ``stop_when_stale`` end the run (``BuildStopped``) before its first model.
    """
    build = NightlyBuild(spark, tables_dir, warehouse_dir, run_log, as_of, run_id)
    with RunLock(spark, f"{build.dir}/_build.lock", run_id, take_over=resume):
        build.freshness = build.check_source_freshness().first()
        if not build.freshness.passed:
            stale = f"orders are stale: the newest is of {build.freshness.newest}, the build of {as_of}"
            if stop_when_stale:
                raise BuildStopped(stale)
            log.warning(stale)
        skip = build.finished_models() if resume else set()
        build.run_models(stop_before=stop_before, skip=skip)
        build.check_results = build.run_checks()
        build.costs = build.record_run_cost()
    return build


def nightly_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all nine models into a new warehouse folder; one row per model with its row count."""
    base = fresh_dir(spark, "nightly_warehouse_build")
    run_log = f"{base}/run_log"
    seed_run_log(spark, tables_dir, run_log)
    build = run_nightly_build(spark, tables_dir, f"{base}/warehouse", run_log)
    return build.model_counts()


def audit_run(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Build the nine models and return the audit rows this run appended to the run log."""
    base = fresh_dir(spark, "audit_run")
    run_log = f"{base}/run_log"
    seed_run_log(spark, tables_dir, run_log)
    run_nightly_build(spark, tables_dir, f"{base}/warehouse", run_log, run_id=run_id)
    log = store.read_store(spark, run_log, runs.RUN_LOG_SCHEMA_COLUMNS)
    return log.filter(F.col("run_id") == run_id)


def nightly_build_resume(spark: SparkSession, tables_dir: str, fail_at: str = "fct_orders") -> DataFrame:
    """A run that fails at ``fail_at``, resumed: finished models are reused, the rest are built.

    Returns one row per model with its row count and whether the resumed run
    built it or reused it.
    """
    base = fresh_dir(spark, "nightly_build_resume")
    run_log = f"{base}/run_log"
    seed_run_log(spark, tables_dir, run_log)
    try:
        run_nightly_build(spark, tables_dir, f"{base}/warehouse", run_log, stop_before=fail_at)
    except BuildStopped:
        pass
    first = NightlyBuild(spark, tables_dir, f"{base}/warehouse", run_log).finished_models()
    build = run_nightly_build(spark, tables_dir, f"{base}/warehouse", run_log, resume=True)
    counts = build.model_counts()
    reused = spark.createDataFrame([(m,) for m in sorted(first)], "model_name string").withColumn("_reused", F.lit(True))
    return counts.join(reused, "model_name", "left").select(
        "model_name", "row_count",
        F.when(F.col("_reused"), F.lit("reused")).otherwise(F.lit("built")).alias("action"),
    )


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, throughput and cost of every run in the run log."""
    return runs.run_metrics(read_table(spark, tables_dir, "model_runs"))

