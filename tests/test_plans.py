"""Plan shape: no Python in the hot path, filters at the scan, one scan for fused checks."""

import pytest

from cartwheel.operators import incremental as inc
from cartwheel.operators import quality as q
from cartwheel.plans import checks, events, warehouse
from cartwheel.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [warehouse.daily_revenue, warehouse.revenue_trends, events.hourly_metrics, events.user_sessions,
     events.parse_event_payloads, checks.staging_suite, checks.raw_events_suite],
)
def test_no_python_udfs(spark, sf001, build):
    text = plan(build(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_high_water_mark_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    orders = Warehouse(spark, sf001).stg_orders
    target = orders.filter("order_date <= date'2025-04-30'")
    out = inc.high_water_filter(orders, "order_date", target, "order_date")
    text = plan(out)
    assert "GreaterThan(order_date,2025-04-30)" in text


def test_row_checks_share_one_scan(spark, sf001):
    from cartwheel.sources.tables import read_table

    events_df = read_table(spark, sf001, "raw_events")
    rules = [q.not_null("e", "event_id"), q.length("e", "country", 2), q.between("e", "price", 0, 10)]
    text = plan(q.summarize(events_df, rules))
    assert text.count("FileScan parquet") == 1


def test_projection_prunes_columns(spark, sf001):
    text = plan(warehouse.daily_revenue(spark, sf001))
    assert "first_name" not in text  # customer names are never read for revenue


@pytest.mark.parametrize("suite", [checks.intermediate_suite, checks.marts_suite])
def test_suites_read_written_models(spark, sf001, suite):
    assert not [f for f in suite(spark, sf001).inputFiles() if "/raw_" in f]
