"""Events stored once, and users active over sliding windows."""

import datetime as dt
import random
from collections import defaultdict

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.plans import events as plans
from cartwheel.plans.events import EventData
from cartwheel.sources import store
from tests.builders import event, table, ts


def _rows(df):
    return sorted(map(str, df.collect()))


def test_events_are_stored_once_as_first_received(spark, tmp_path):
    late, early = ts("2025-05-10 10:00:09"), ts("2025-05-10 10:00:05")
    other = "223e4567-e89b-12d3-a456-426614174000"
    base = event()[0]
    rows = [
        event(event_id=base.upper(), created_at=late, country="DE"),
        event(country="US"), event(country=None), event(country=None),
        event(event_id=other, created_at=late),
    ]
    received = ev.as_deliveries(table(spark, "raw_events", rows))
    unique = store.CombiningTable(spark, str(tmp_path / "events"), ev.unique_events)
    assert unique.read() is None
    assert unique.load(received.where("country = 'DE'"), 1) == 1
    assert unique.load(received.where("country IS NULL OR country = 'US'"), 2) == 2
    unique.fold()
    assert unique.load(received, 2) == unique.load(received, 1) == 0  # both finished before
    found = {r.event_id: (r.country, r.deliveries, r.created_at, r.last_received_at) for r in unique.read().collect()}
    at = lambda t: t.replace(tzinfo=None)
    assert found == {base: (None, 4, at(early), at(late)), other: ("US", 1, at(late), at(late))}
    unique.load(received.where(received.event_id == other), 3)
    assert {r.event_id: r.deliveries for r in unique.read().collect()} == {base: 4, other: 2}


def test_any_cut_into_loads_gives_the_same_events(spark, odd):
    received = ev.as_deliveries(EventData(spark, odd).valid)
    found = plans.deduplicated_event_store(spark, odd)
    assert _rows(found) == _rows(ev.unique_events(received))
    assert found.agg({"deliveries": "sum"}).first()[0] == received.count()


def test_active_users_equal_brute_force(spark):
    rng = random.Random(2)
    first = dt.date(2025, 5, 1)
    days = defaultdict(set)
    rows = []
    for k in range(600):
        user, day = rng.choice([None, *"abcdefghij"]), first + dt.timedelta(days=int(rng.triangular(-60, 45, 10)))
        days[user].add(day)
        rows.append(event(user_id=user, timestamp=dt.datetime.combine(day, dt.time(rng.randint(0, 23)), dt.timezone.utc)))
    days.pop(None)
    last = dt.date(2025, 6, 20)
    found = {r.event_date: tuple(r)[1:] for r in em.rolling_active_users(table(spark, "raw_events", rows), first, last).collect()}
    assert len(found) == 51
    for day, counts in found.items():
        active = [
            sum(any(day - dt.timedelta(days=n) < d <= day for d in own) for own in days.values()) for n in (1, 7, 30)
        ]
        new = sum(min(own) == day for own in days.values())
        assert counts == (*active, new, active[0] / active[2] if active[2] else None)
