"""The daily scorecard of received events, on days worked out by hand and against a plain count."""

from collections import Counter, defaultdict

from cartwheel.operators import events as ev
from cartwheel.plans import events as plans
from tests.builders import event, table, ts


def test_repeats_count_on_every_receipt_but_the_first(spark):
    other = "223e4567-e89b-12d3-a456-426614174000"
    first_day, second_day = ts("2025-05-10 10:05:00"), ts("2025-05-11 00:00:00")
    rows = [
        event(created_at=first_day),  # 300 seconds after the event
        event(created_at=second_day), event(created_at=second_day),
        event(event_id=other, created_at=second_day, country="xx", event_type="stare"),
        event(event_id=None, created_at=second_day, timestamp=None),
        event(event_id=None, created_at=ts("2025-05-12 01:00:00"), timestamp=None),
        event(created_at=None),
    ]
    found = ev.daily_quality_scorecard(ev.validate_events(table(spark, "raw_events", rows))).orderBy("ingest_date").collect()
    assert [(str(r.ingest_date), *r[1:]) for r in found] == [
        ("2025-05-10", 1, 1.0, 1.0, 0, None, True, True),
        ("2025-05-11", 4, 0.5, 0.0, 2, "event_id is required", False, False),
        ("2025-05-12", 1, 0.0, None, 0, "event_id is required", False, False),
    ]


def test_scorecard_equals_a_plain_count(spark, sf001):
    rows = [r for r in plans.validate_events(spark, sf001).collect() if r.created_at]
    first, days = {}, defaultdict(list)
    for r in rows:
        days[r.created_at.date()].append(r)
        if r.event_id is not None:
            first[r.event_id] = min(first.get(r.event_id, r.created_at), r.created_at)
    firsts = Counter(seen.date() for seen in first.values())
    wanted = {}
    for day, of_day in days.items():
        delays = [(r.created_at - r.timestamp).total_seconds() <= 300 for r in of_day if r.timestamp]
        errors = Counter(message for r in of_day for message in r.errors)
        top = min(errors, key=lambda message: (-errors[message], message)) if errors else None
        wanted[day] = (
            len(of_day), sum(r.is_valid for r in of_day) / len(of_day), sum(delays) / len(delays) if delays else None,
            sum(r.event_id is not None for r in of_day) - firsts[day], top,
        )
    found = {r.ingest_date: tuple(r)[1:6] for r in plans.daily_quality_scorecard(spark, sf001).collect()}
    assert found == wanted
