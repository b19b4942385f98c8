"""Payload parsing and batch ingest on made-up request bodies."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.plans.jobs import checked_payloads, ingest_batch, ingested_events, quarantined_payloads
from cartwheel.sources.payloads import parse_event_payloads
from tests.builders import table, ts

GOOD = (
    '{"event_id": "123e4567-e89b-12d3-a456-426614174000", "event_type": "page_view", '
    '"timestamp": "2025-05-01T05:10:50.698Z", "session_id": "s1", "user_id": "u1", "page_url": "/p/gr\\u00f6\\u00dfe", '
    '"device_type": "mobile", "country": "DE", "ip_address": "1.2.3.4", "product_id": "SKU-1", "category": "Home", '
    '"price": 12.345, "quantity": 2, "props": {"k": 1}, "referrer": "x"}'
)

PAYLOADS = [
    GOOD,
    '{"event_id": 5, "timestamp": "2025-05-01T07:10:50+02:00", "price": "2.675", "quantity": "3", "session_id": "s"}',
    '{"timestamp": "2025-05-01 05:10:50", "price": "abc", "quantity": 2.0}',
    '{"timestamp": 1714000000000, "price": null}',
    '{"timestamp": "yesterday", "quantity": "2.5"}',
    '{"timestamp": "02/05/2025 07:38"}',
    "[1, 2]",
    "null",
    "",
    '{"event_id": "x", "trunc',
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, ts("2025-05-01 06:00:00"), p) for i, p in enumerate(PAYLOADS)]
    return {r.ingest_seq: r for r in parse_event_payloads(table(spark, "event_payloads", rows)).collect()}


def test_object_payload(parsed):
    r = parsed[0]
    assert r.parse_ok
    assert r.event_time == dt.datetime(2025, 5, 1, 5, 10, 50, 698000)
    assert r.page_url == "/p/größe"
    assert r.price == Decimal("12.35")  # half up
    assert r.quantity == 2


def test_types_and_offsets(parsed):
    r = parsed[1]
    assert r.event_id is None  # a number is not text
    assert r.event_time == dt.datetime(2025, 5, 1, 5, 10, 50)
    assert r.price == Decimal("2.68") and r.quantity == 3


def test_unusable_values_become_null(parsed):
    assert parsed[2].event_time is None and parsed[2].timestamp_text == "2025-05-01 05:10:50"
    assert parsed[2].price is None and parsed[2].quantity is None
    assert parsed[3].event_time is None and parsed[3].timestamp_text is None
    assert parsed[4].event_time is None and parsed[4].timestamp_text == "yesterday" and parsed[4].quantity is None
    assert parsed[5].event_time is None


@pytest.mark.parametrize("seq", [6, 7, 8, 9])
def test_non_objects_are_flagged_not_dropped(parsed, seq):
    r = parsed[seq]
    assert r.parse_ok is False
    assert r.event_id is None and r.event_time is None


def test_batch_ingest_counts(spark, tmp_path):
    rows = [(i, ts("2025-05-01 06:00:00"), p) for i, p in enumerate(PAYLOADS)]
    payloads = table(spark, "event_payloads", rows)
    counts = ingest_batch(payloads, str(tmp_path / "ingested"), "b1")
    assert counts == {"batch_id": "b1", "payloads": 10, "parsed": 6, "valid": 1, "quarantined": 9}
    stored = ingested_events(spark, str(tmp_path / "ingested"))
    assert [r.ingest_seq for r in stored.collect()] == [0]
    quarantined = quarantined_payloads(spark, str(tmp_path / "ingested")).collect()
    assert {r.ingest_seq for r in quarantined} == set(range(1, 10))
    assert all(r.errors for r in quarantined)


def test_checked_payload_errors(spark):
    rows = [(0, ts("2025-05-01 06:00:00"), "[]")]
    (r,) = checked_payloads(table(spark, "event_payloads", rows)).collect()
    assert r.errors == ["payload is not a JSON object"] and not r.is_valid and r.payload == "[]"


@pytest.mark.parametrize(
    ("payload", "ok"),
    [
        ('{"event_id":"a"}', True),
        (' {"event_id":"a"} \n', True),
        ('{"event_id":"a"} junk', False),
        ('{"event_id":"a"}{"event_id":"b"}', False),
        ('{"event_id":"a"},{"event_id":"b"}', False),
        ('{"event_id":"a"}] junk', False),
        ('{"event_id":"a"}} junk', False),
        ('["a"]', False),
        ("null", False),
    ],
)
def test_nothing_may_follow_the_object(spark, payload, ok):
    row = parse_event_payloads(table(spark, "event_payloads", [(1, ts("2025-05-10 10:00:00"), payload)])).first()
    assert row.parse_ok is ok
    assert row.event_id == ("a" if ok else None)
