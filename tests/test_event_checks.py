"""Checks of the event table on few events, on both sides of each limit, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import quality as q
from cartwheel.plans import checks, events
from cartwheel.plans.incremental import reconcile
from tests.builders import event, table, ts

NOW = ts("2025-06-01 00:00:00")


@pytest.fixture
def stored(spark, tmp_path):
    def write(rows):
        table(spark, "raw_events", rows).write.parquet(f"{tmp_path}/raw_events.parquet")
        return str(tmp_path)

    return write


def test_timestamp_window(spark, stored):
    hour, second, year = dt.timedelta(hours=1), dt.timedelta(seconds=1), dt.timedelta(days=365)
    times = [NOW, NOW + hour, NOW + hour + second, NOW - year, NOW - year - second, NOW - 2 * year, None]
    rows = {r.check_name: r for r in checks.check_timestamp_window(spark, stored([event(timestamp=t) for t in times]), NOW).collect()}
    future, stale = rows["raw_events.timestamp.not_future"], rows["raw_events.timestamp.not_stale"]
    assert (future.rows_checked, future.rows_failed, future.severity, future.passed) == (6, 1, "error", False)
    assert (stale.rows_checked, stale.rows_failed, stale.severity, stale.passed) == (6, 2, "warning", False)


def test_purchase_completeness(spark, stored):
    rows = [event(event_type="purchase") for _ in range(2)] + [
        event(event_type="purchase", price=None), event(event_type="purchase", product_id=None), event(price=None),
    ]
    folder = stored(rows)
    r = checks.check_purchase_completeness(spark, folder).first()
    assert (r.rows_checked, r.rows_failed, r.failure_rate, r.passed) == (4, 2, 0.5, False)
    assert not checks.check_purchase_completeness(spark, folder, max_share=0.5).first().passed  # has to stay below
    assert checks.check_purchase_completeness(spark, folder, max_share=0.51).first().passed


def test_freshness(spark, stored):
    folder = stored([event(created_at=NOW - dt.timedelta(hours=h)) for h in (24, 90)])
    r = checks.check_freshness(spark, folder, NOW).first()
    assert (r.rows_checked, r.age_hours, r.severity, r.passed) == (2, 24.0, "warning", True)
    assert not checks.check_freshness(spark, folder, NOW + dt.timedelta(seconds=1)).first().passed


def test_ingest_latency(spark, stored):
    def arriving(seconds):
        return event(timestamp=NOW, created_at=NOW + dt.timedelta(seconds=seconds))

    folder = stored([arriving(s) for s in (0, 10, 300, 301)] + [event(timestamp=None)])
    r = checks.check_ingest_latency(spark, folder).first()
    assert (r.rows_checked, r.rows_failed, r.on_time_share, r.passed) == (4, 1, 0.75, False)
    assert checks.check_ingest_latency(spark, folder, share=0.75).first().passed


def test_session_consistency(spark, stored):
    rows = [event(session_id=s, user_id=u) for s, u in [
        ("a", "u1"), ("a", "u2"), ("b", "u1"), ("b", None), ("c", "u3"), ("c", "u3"), (None, "u1"), (None, "u2"),
    ]]
    folder = stored(rows)
    r = checks.check_session_consistency(spark, folder).first()
    assert (r.rows_checked, r.rows_failed, r.passed) == (3, 1, True)
    assert not checks.check_session_consistency(spark, folder, limit=1).first().passed


def test_hourly_completeness(spark):
    hours = spark.createDataFrame([(ts(f"2025-05-10 {h:02d}:00:00"),) for h in (0, 1, 2, 4)], "hour timestamp")
    r = checks.hourly_completeness(hours).first()
    assert (r.rows_checked, r.expected_hours, r.missing_hours, r.completeness, r.passed) == (4, 5, 1, 0.8, False)
    assert checks.hourly_completeness(hours.where("hour < '2025-05-10 03:00:00'")).first().passed


def test_pair_greater(spark):
    df = spark.createDataFrame([(2, 1), (1, 1), (0, 1), (None, 1), (1, None)], "a int, b int")
    loose, strict = (q.summarize(df, [q.pair_greater("t", "a", "b", or_equal=e)]).first() for e in (True, False))
    assert (loose.rows_checked, loose.rows_failed) == (3, 1)
    assert (strict.rows_checked, strict.rows_failed) == (3, 2)


def test_business_checks(spark):
    dim = spark.createDataFrame(
        [(1, "Ida", Decimal(20000), True), (2, "Jon", Decimal(15000), True), (3, "Kim", Decimal(5), False)],
        "customer_id long, full_name string, lifetime_value decimal(20,2), is_high_value boolean",
    )
    fct = spark.createDataFrame(
        [(1, Decimal(9), True), (1, Decimal(0), True), (9, Decimal(0), False)],
        "customer_id long, order_total decimal(10,2), is_completed boolean",
    )
    rows = {r.check_name: (r.rows_checked, r.rows_failed) for r in q.run_suite(checks.business_checks(dim, fct)).collect()}
    assert rows == {"fct_orders.positive_order_amounts": (2, 1), "dim_customers.high_value_has_orders": (3, 1)}


@pytest.mark.parametrize(("loaded", "passed"), [("95.01", True), ("95.00", False), ("104.99", True), ("105.00", False)])
def test_reconcile_allows_less_than_five_per_cent(spark, loaded, passed):
    expected = spark.createDataFrame([(Decimal("60.00"),), (Decimal("40.00"),)], "total decimal(10,2)")
    actual = spark.createDataFrame([(Decimal(loaded),)], "revenue decimal(10,2)")
    assert reconcile(expected, "total", actual, "revenue", "r").first().passed is passed


def test_count_of_one_event_type(spark, stored):
    folder = stored([event(), event(event_id="123e4567-e89b-12d3-a456-426614174001"), event(event_type="nonsense")])
    assert [tuple(r) for r in events.event_stats(spark, folder, "page_view").collect()] == [("page_view", 2)]
    assert [tuple(r) for r in events.event_stats(spark, folder, "login").collect()] == [("login", 0)]
