"""Gates before and after a build, and the product mart, on small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import orders
from cartwheel.operators import quality as q
from cartwheel.plans import gates


def test_a_stale_source_stops_the_builds_that_read_it(spark, odd, tmp_path):
    found = {r.source: r for r in gates.source_freshness_gate(spark, odd).collect()}
    assert set(found) == set(gates.SOURCE_TIMES)
    newest = found["raw_events"].newest
    payloads = spark.read.parquet(f"{odd}/event_payloads.parquet").where("received_at <= '2025-06-01 02:00:00'")
    assert found["event_payloads"].newest == payloads.agg({"received_at": "max"}).first()[0]

    later = newest.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=30)
    fresh = gates.source_gate(spark, odd, str(tmp_path / "report"), later, limit=10_000).collect()
    assert all(r.is_fresh for r in fresh)
    with pytest.raises(q.QualityGateError, match="raw_orders.freshness"):
        gates.source_gate(spark, odd, str(tmp_path / "gate"), later + dt.timedelta(days=9), needed=["raw_orders"])
    assert list((tmp_path / "gate").glob("version=1/_SUCCESS"))
    before_all = gates.source_gate(spark, odd, str(tmp_path / "old"), dt.datetime(1950, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert {(r.newest, r.age_hours, r.is_fresh) for r in before_all} == {(None, None, False)}


def test_a_further_test_joins_the_gate_and_can_stop_it(spark, odd, tmp_path):
    names = ["dim_customers.high_value_has_orders", "fct_orders.positive_order_amounts", "fct_orders.row_count"]
    reported = {r.check_name: r for r in gates.custom_checks_gate(spark, odd).collect()}
    assert sorted(reported) == ["daily_revenue.reconcile", *names]
    offending = spark.createDataFrame([(7, "too late")], "order_id long, reason string")
    with pytest.raises(q.QualityGateError, match="orders.on_time"):
        gates.custom_gate(spark, odd, str(tmp_path), [q.QueryRule("orders.on_time", offending)])
    stored = spark.read.parquet(str(tmp_path / "failures" / "further_tests" / "version=1"))
    assert [(r.order_id, r.reason, r.check_name) for r in stored.collect()] == [(7, "too late", "orders.on_time")]
    results = {r.check_name: r.rows_failed for r in spark.read.parquet(str(tmp_path / "results" / "version=1")).collect()}
    assert results["orders.on_time"] == 1


def test_product_sales_by_hand(spark):
    money = Decimal
    lines = [
        (1, 1, 10, 2), (1, 1, 10, 2), (1, 2, 10, 1), (2, 1, 10, None), (2, 2, 11, 3), (3, 1, 12, -1),
        (4, 1, 10, 5), (5, 1, 99, 1), (6, 1, 13, 4), (None, 1, 10, 1),
    ]
    placed = [
        (1, dt.date(2024, 3, 9), True), (1, dt.date(2024, 2, 29), True), (2, dt.date(2024, 2, 1), True),
        (3, dt.date(2024, 2, 2), True), (4, dt.date(2024, 2, 2), False), (5, dt.date(2024, 2, 2), True),
        (6, dt.date(2024, 2, 3), True),
    ]
    products = [
        (10, "Lamp", "home", "s", money("5.00"), money("2.00")), (10, "Old lamp", "home", "s", money("4.00"), money("1.00")),
        (11, "Vase", "home", "s", money("5.00"), None), (12, "Odd", None, "s", money("9.00"), money("1.00")),
        (13, "Even", None, "s", money("9.00"), money("1.00")),
    ]
    found = orders.product_sales(
        spark.createDataFrame(lines, "order_id long, line_number int, product_id long, quantity int"),
        spark.createDataFrame(placed, "order_id long, order_date date, is_completed boolean"),
        spark.createDataFrame(
            products,
            "product_id long, product_name string, category string, supplier string, unit_price decimal(10,2), cost_per_unit decimal(10,2)",
        ),
    )
    assert dict(found.dtypes)["revenue"] == "decimal(31,2)" and dict(found.dtypes)["profit"] == "decimal(32,2)"
    february = dt.date(2024, 2, 1)
    # The two products of 15.00 share the first rank, and those without a category are ranked among themselves.
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        (february, 10, "Lamp", "home", 2, 3, money("15.00"), money("6.00"), money("9.00"), 1),
        (february, 11, "Vase", "home", 1, 3, money("15.00"), money("0.00"), money("0.00"), 1),
        (february, 12, "Odd", None, 1, -1, money("-9.00"), money("-1.00"), money("-8.00"), 2),
        (february, 13, "Even", None, 1, 4, money("36.00"), money("4.00"), money("32.00"), 1),
    ]
