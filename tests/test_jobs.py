"""Scheduled jobs, the nightly build and the quality gates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import quality as q
from cartwheel.plans import build, gates, jobs
from cartwheel.sources import store


def test_customer_aggregation_rerun_replaces_only_its_date(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    first = jobs.customer_aggregation(spark, sf001, out, dt.date(2025, 5, 30)).collect()
    jobs.customer_aggregation(spark, sf001, out, dt.date(2025, 5, 31))
    again = jobs.customer_aggregation(spark, sf001, out, dt.date(2025, 5, 31)).collect()
    schema = jobs.customer_counts(spark.createDataFrame([], "customer_id bigint, signup_date date, country_code string, customer_segment string"), dt.date(2025, 5, 31)).schema
    assert store.read_partition(spark, out, "run_date", dt.date(2025, 5, 30), schema).count() == len(first)
    assert store.read_partition(spark, out, "run_date", dt.date(2025, 5, 31), schema).count() == len(again)
    assert store.VersionedTable(spark, f"{out}/run_date=2025-05-31").versions() == [1, 2]
    assert sum(r.customers_to_date for r in again) >= sum(r.customers_to_date for r in first)


def test_order_enrichment_keeps_every_order_of_the_day(spark, sf001, tmp_path):
    out = jobs.order_enrichment(spark, sf001, str(tmp_path / "orders"), dt.date(2025, 5, 31))
    from cartwheel.plans.warehouse import Warehouse

    orders = Warehouse(spark, sf001).stg_orders.filter(F.col("order_date") == F.lit(dt.date(2025, 5, 31)))
    assert out.select("order_id").distinct().count() == orders.select("order_id").distinct().count()


def test_second_nightly_build_changes_no_table(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    build.seed_run_log(spark, sf001, log)
    first = build.run_nightly_build(spark, sf001, str(tmp_path / "wh"), log)
    tables = {m: sorted(map(tuple, first.table(m).collect())) for m in ["dim_customers", "fct_orders", "customer_lifetime_value", "daily_revenue"]}
    second = build.run_nightly_build(spark, sf001, str(tmp_path / "wh"), log, run_id="run-0002")
    for m, rows in tables.items():
        assert sorted(map(tuple, second.table(m).collect())) == rows
    audit = store.read_store(spark, log).filter(F.col("run_id").isin("run-0001", "run-0002"))
    assert audit.filter(F.col("status") == "success").count() == 18


def test_a_resumed_run_takes_over_its_own_lock(spark, tmp_path):
    folder = f"file://{tmp_path}/wh/_build.lock"
    build.RunLock(spark, folder, "run-1").__enter__()  # never released, as if the run had been killed
    for other in (build.RunLock(spark, folder, "run-1"), build.RunLock(spark, folder, "run-2", take_over=True)):
        with pytest.raises(RuntimeError, match="another run holds .*run-1"):
            other.__enter__()
    with build.RunLock(spark, folder, "run-1", take_over=True):
        pass
    with build.RunLock(spark, folder, "run-2"):
        pass


def test_build_lock_allows_one_run(spark, tmp_path):
    folder = f"file://{tmp_path}/wh/_build.lock"
    with build.RunLock(spark, folder):
        with pytest.raises(RuntimeError, match="another run holds"):
            with build.RunLock(spark, folder):
                pass
    with build.RunLock(spark, folder):
        pass  # free again


def test_gate_raises_after_storing_failures(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    suite = {"s": [q.TableChecks("t", df, [q.not_null("t", "id"), q.unique("t", "id")])]}
    with pytest.raises(q.QualityGateError) as err:
        gates.run_gate(suite, str(tmp_path / "failures"), str(tmp_path / "results"))
    assert err.value.failed_checks == ["t.id.not_null", "t.id.unique"]
    stored = store.read_table_version(spark, str(tmp_path / "failures" / "s" / "t"))
    assert stored.count() == 3
    report = gates.run_gate(suite, str(tmp_path / "f2"), str(tmp_path / "r2"), enforce=False).first()
    assert (report.checks_total, report.checks_passed, report.pass_rate) == (2, 0, 0.0)


def test_warnings_never_fail_the_gate(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id bigint")
    rule = q.RowRule("t.id.never", F.lit(True), F.lit(True), q.WARNING)
    report = gates.run_gate({"s": [q.TableChecks("t", df, [rule])]}, str(tmp_path / "f"), str(tmp_path / "r")).first()
    assert report.checks_failed == 1


def test_resume_builds_only_unfinished_models(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    build.seed_run_log(spark, sf001, log)
    with pytest.raises(build.BuildStopped):
        build.run_nightly_build(spark, sf001, str(tmp_path / "wh"), log, stop_before="fct_orders")
    done = build.NightlyBuild(spark, sf001, str(tmp_path / "wh"), log).finished_models()
    assert done == {"stg_customers", "stg_orders", "stg_products", "int_customer_orders", "int_order_items", "dim_customers"}
    resumed = build.run_nightly_build(spark, sf001, str(tmp_path / "wh"), log, resume=True)
    assert store.VersionedTable(spark, str(tmp_path / "wh" / "dim_customers")).versions() == [1]
    full_log = str(tmp_path / "log2")
    build.seed_run_log(spark, sf001, full_log)
    full = build.run_nightly_build(spark, sf001, str(tmp_path / "wh2"), full_log)
    for m in ["fct_orders", "customer_lifetime_value", "daily_revenue"]:
        assert sorted(map(tuple, resumed.table(m).collect())) == sorted(map(tuple, full.table(m).collect()))


def test_stale_orders_stop_the_build_if_asked(spark, sf001, tmp_path):
    with pytest.raises(build.BuildStopped, match="stale"):
        build.run_nightly_build(
            spark, sf001, str(tmp_path / "wh"), str(tmp_path / "log"), as_of=dt.date(2025, 7, 1), stop_when_stale=True
        )
    assert not (tmp_path / "wh" / "stg_orders").exists()
