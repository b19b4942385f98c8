"""Event validation, enrichment and aggregation on small built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from tests.builders import event, table, ts


def validate(spark, rows):
    return ev.validate_events(table(spark, "raw_events", rows)).collect()


def test_complete_page_view_is_valid(spark):
    (r,) = validate(spark, [event()])
    assert r.is_valid and r.errors == [] and r.warnings == []


@pytest.mark.parametrize(
    "change, message",
    [
        (dict(event_id=None), "event_id is required"),
        (dict(event_id="not-a-uuid"), "event_id is not a valid UUID"),
        (dict(event_id="123e4567e89b12d3a456426614174000"), "event_id is not a valid UUID"),
        (dict(event_id="123e4567-e89b-12d3-a456-426614174000\n"), "event_id is not a valid UUID"),
        (dict(timestamp=None), "timestamp is required"),
        (dict(timestamp=ts("2025-05-10 12:00:00")), "timestamp is in the future"),
        (dict(session_id=None), "session_id is required"),
        (dict(event_type="invalid_type"), "invalid event_type"),
        (dict(event_type="PAGE_VIEW"), "invalid event_type"),
        (dict(event_type=None), "invalid event_type"),
        (dict(price=Decimal("-10.00")), "price must not be negative"),
        (dict(event_type="purchase", product_id=None), "product_id is required for purchase"),
        (dict(country="USA"), "invalid country"),
        (dict(country="u"), "invalid country"),
        (dict(ip_address="999.999.999.999"), "invalid ip_address"),
        (dict(ip_address="unknown"), "invalid ip_address"),
        (dict(ip_address="1.2.3"), "invalid ip_address"),
        (dict(ip_address="2001:db8:::1"), "invalid ip_address"),
    ],
)
def test_one_broken_rule_gives_one_error(spark, change, message):
    (r,) = validate(spark, [event(**change)])
    assert r.errors == [message]
    assert not r.is_valid


@pytest.mark.parametrize("ip", ["10.0.0.255", "2001:db8::223", "::1", "fe80::1:2:3:4", "2001:0db8:0000:0000:0000:ff00:0042:8329", "::ffff:192.0.2.1"])
def test_valid_ip_addresses(spark, ip):
    (r,) = validate(spark, [event(ip_address=ip)])
    assert r.is_valid


def test_future_tolerance_is_one_hour(spark):
    ok, late = validate(spark, [
        event(timestamp=ts("2025-05-10 11:00:05")),
        event(timestamp=ts("2025-05-10 11:00:06")),
    ])
    assert ok.is_valid and not late.is_valid


def test_all_broken_rules_are_reported_in_order(spark):
    (r,) = validate(spark, [event(event_id=None, session_id=None, country="usa", event_type="bogus")])
    assert r.errors == ["event_id is required", "session_id is required", "invalid event_type", "invalid country"]


def test_warnings_keep_event_valid(spark):
    (r,) = validate(spark, [event(user_id=None, page_url="htp:/bad url%%")])
    assert r.is_valid
    assert r.warnings == ["user_id is missing", "page_url is malformed"]
    (ok,) = validate(spark, [event(page_url="https://shop.example.com/x")])
    assert ok.warnings == []


def test_batch_summary_with_repeated_ids(spark):
    rows = [event()] * 4 + [event(event_id="bad")]
    validated = ev.validate_events(table(spark, "raw_events", rows))
    s = ev.validation_summary(validated).first()
    assert (s.total_events, s.valid_events, s.invalid_events) == (5, 4, 1)
    assert s.pass_rate == pytest.approx(0.8)
    counts = {(r.level, r.message): r.events for r in ev.validation_error_counts(validated).collect()}
    assert counts == {("error", "event_id is not a valid UUID"): 1}


def test_summary_of_empty_batch(spark):
    s = ev.validation_summary(ev.validate_events(table(spark, "raw_events", []))).first()
    assert s.total_events == 0 and s.pass_rate is None


def test_enrichment(spark):
    rows = [
        event(price=Decimal("15"), device_type="Mobile", timestamp=ts("2025-05-10 10:30:00")),
        event(price=Decimal("75"), device_type=" tablet ", timestamp=ts("2025-05-11 23:59:59")),
        event(price=Decimal("350"), device_type="DESKTOP"),
        event(price=Decimal("1500"), device_type="smart_tv"),
        event(price=None, device_type=None),
        event(price=Decimal("50"), device_type="bot"),
    ]
    out = ev.enrich_events(table(spark, "raw_events", rows)).collect()
    assert [r.price_tier for r in out] == ["budget", "mid-range", "premium", "luxury", None, "mid-range"]
    assert [r.device_category for r in out] == ["mobile", "mobile", "desktop", "other", None, "other"]
    assert out[0].hour == dt.datetime(2025, 5, 10, 10, 0) and out[0].hour_of_day == 10
    assert out[0].day_of_week == 5 and out[0].is_weekend  # 2025-05-10 is a Saturday
    assert out[1].day_of_week == 6 and out[1].event_date == dt.date(2025, 5, 11)


def test_session_summary(spark):
    rows = [
        event(event_id="00000000-0000-0000-0000-000000000001", timestamp=ts("2025-05-10 10:00:00"), user_id=None),
        event(event_id="00000000-0000-0000-0000-000000000002", event_type="purchase", price=Decimal("99.99"),
              quantity=1, timestamp=ts("2025-05-10 10:05:00"), created_at=ts("2025-05-10 10:05:01"),
              user_id="user_2", device_type="desktop"),
    ]
    (s,) = em.user_sessions(table(spark, "raw_events", rows)).collect()
    assert (s.event_count, s.purchases, s.total_revenue) == (2, 1, Decimal("99.99"))
    assert s.duration_seconds == 300.0
    assert s.user_id == "user_2"  # first non-NULL user
    assert s.device_type == "mobile"


def test_product_interactions(spark):
    rows = [
        event(event_type="page_view", user_id="u1"),
        event(event_type="add_to_cart", user_id="u1", quantity=1),
        event(event_type="purchase", user_id="u2", quantity=2),
        event(product_id=None, user_id="u3"),
    ]
    (p,) = em.product_interactions(table(spark, "raw_events", rows)).collect()
    assert (p.product_id, p.views, p.cart_adds, p.purchases, p.unique_users) == ("SKU-000101", 1, 1, 1, 2)


def test_hourly_metrics_range_and_zero_fill(spark):
    rows = [
        event(timestamp=ts("2025-05-10 10:15:00"), created_at=ts("2025-05-10 10:15:00")),
        event(timestamp=ts("2025-05-10 10:45:00"), created_at=ts("2025-05-10 10:45:00"), event_type="purchase",
              price=Decimal("10.00"), quantity=None),
        event(timestamp=ts("2025-05-10 12:10:00"), created_at=ts("2025-05-10 12:10:00"), session_id="s2", user_id=None),
        event(timestamp=ts("2025-05-10 13:00:00"), created_at=ts("2025-05-10 13:00:00")),
    ]
    start, end = ts("2025-05-10 10:00:00"), ts("2025-05-10 13:00:00")
    out = em.hourly_metrics(table(spark, "raw_events", rows), start, end).orderBy("hour").collect()
    assert len(out) == 3
    assert (out[0].total_events, out[0].unique_users, out[0].purchases, out[0].total_revenue) == (2, 1, 1, Decimal("10.00"))
    assert out[0].avg_session_duration == 1800.0
    assert (out[1].total_events, out[1].total_revenue, out[1].avg_session_duration) == (0, Decimal("0.00"), None)
    assert (out[2].total_events, out[2].unique_users) == (1, 0)


def test_product_metrics_first_category_and_conversion(spark):
    rows = [
        event(event_id="00000000-0000-0000-0000-000000000002", category=None, timestamp=ts("2025-05-10 09:00:00")),
        event(event_id="00000000-0000-0000-0000-000000000003", category="B", timestamp=ts("2025-05-10 10:00:00")),
        event(event_id="00000000-0000-0000-0000-000000000001", category="A", timestamp=ts("2025-05-10 10:00:00")),
        event(event_type="purchase", quantity=3, price=Decimal("2.50"), timestamp=ts("2025-05-10 11:00:00")),
    ]
    (p,) = em.product_metrics(table(spark, "raw_events", rows)).collect()
    assert p.category == "A"
    assert (p.views, p.purchases, p.revenue) == (3, 1, Decimal("7.50"))
    assert p.conversion_rate == pytest.approx(1 / 3)


def test_event_stats_and_latest(spark):
    rows = [event(event_type="click"), event(), event(timestamp=ts("2025-05-10 10:30:00"), event_id="00000000-0000-0000-0000-00000000000a")]
    df = table(spark, "raw_events", rows)
    stats = {r.event_type: r.event_count for r in em.event_stats(df).collect()}
    assert stats == {"click": 1, "page_view": 2, "all": 3}
    latest = em.latest_events(df, 2).collect()
    assert [r.event_id for r in latest] == ["00000000-0000-0000-0000-00000000000a", "123e4567-e89b-12d3-a456-426614174000"]


def test_approximate_users_close_to_exact(spark, sf001):
    from cartwheel.plans import events

    approx = events.approx_hourly_unique_users(spark, sf001)
    valid = events.EventData(spark, sf001).valid
    exact = valid.filter(em.in_range(em.DEFAULT_START, em.DEFAULT_END)).groupBy(
        F.date_trunc("hour", "timestamp").alias("hour")
    ).agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, "hour", "full").collect()
    assert joined
    for r in joined:
        assert r.total_events == r.n
        assert abs(r.approx_unique_users - r.exact) <= 0.05 * r.exact


def test_latest_events_match_brute_force(spark, sf001):
    from cartwheel.plans import events

    got = [tuple(r) for r in events.latest_events(spark, sf001, 50).collect()]
    rows = [tuple(r) for r in events.EventData(spark, sf001).valid.select(*em.LATEST_COLUMNS).collect()]
    # Brute force: a full sort on (timestamp desc, event_id asc, created_at desc), as stable passes.
    rows.sort(key=lambda r: r[7], reverse=True)
    rows.sort(key=lambda r: r[0])
    rows.sort(key=lambda r: r[2], reverse=True)
    key = lambda r: (r[2], r[0], r[7])
    assert [key(r) for r in got] == [key(r) for r in rows[:50]]


def test_split_routes_every_row_once(spark, tmp_path):
    from cartwheel.plans import events

    rows = [event(), event(), event(event_id=None), event(country="USA", user_id=None)]
    validated = ev.validate_events(table(spark, "raw_events", rows))
    assert ev.valid_events(validated).count() + ev.quarantined_events(validated).count() == 4
    path = str(tmp_path / "events")
    counts = events.route_events(validated, path, "b1")
    assert counts == {"events": 4, "valid": 2}
    stored = events.stored_events(spark, path)
    quarantined = events.quarantine(spark, path)
    assert stored.count() == 2 and quarantined.count() == 2
    assert stored.columns == ev.EVENT_COLUMNS
    assert sorted(r.errors[0] for r in quarantined.collect()) == ["event_id is required", "invalid country"]
