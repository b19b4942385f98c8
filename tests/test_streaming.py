"""Streams over landed files equal their batch counterparts, across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.plans import events as event_plans
from cartwheel.plans.jobs import STORE_COLUMNS, checked_payloads
from cartwheel.sources.tables import read_table
from cartwheel.streaming import jobs
from tests.builders import event, table, ts
from tests.compare import same_frames


def land_in_order(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order`` and give them rising modification times."""
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return [os.path.join(folder, f) for f in files]


def two_phase(spark, df, order, tmp_path, run, parts=6):
    staged = land_in_order(df, order, str(tmp_path / "staged"), parts)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, src in enumerate(staged):
        dst = landing / f"{i:04d}.parquet"
        dst.write_bytes(open(src, "rb").read())
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        if i == len(staged) // 2:
            run(str(landing))
    run(str(landing))
    run(str(landing))  # nothing new: a rerun changes nothing


@pytest.fixture(scope="module")
def events_df(spark, sf001):
    return read_table(spark, sf001, "raw_events")


def test_stream_enrich_equals_batch(spark, sf001, events_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    two_phase(spark, events_df, ["created_at"], tmp_path, lambda l: jobs.run_event_enrichment(spark, l, out, ckpt))
    got = spark.read.parquet(out).select(*ev.ENRICHED_COLUMNS)
    want = event_plans.enrich_events(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_stats_equal_batch(spark, sf001, events_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    two_phase(spark, events_df, ["created_at"], tmp_path, lambda l: jobs.run_event_stats(spark, l, out, ckpt))
    got = {r.event_type: r.event_count for r in jobs.current(spark, out, ["event_type"]).collect()}
    want = {r.event_type: r.event_count for r in event_plans.event_stats(spark, sf001).collect()}
    assert got == want


def test_hourly_processor_equals_batch_over_all_hours(spark, sf001, events_df, tmp_path):
    out, ckpt, st = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "store")
    two_phase(spark, events_df, ["created_at"], tmp_path, lambda l: jobs.run_hourly_processor(spark, l, st, out, ckpt))
    got = jobs.current(spark, out, ["hour"]).select(*em.HOURLY_COLUMNS)
    same_frames(got, event_plans.all_hours(spark, sf001))


def test_windowed_metrics_within_bounds(spark, sf001, events_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    two_phase(spark, events_df, ["created_at"], tmp_path, lambda l: jobs.run_windowed_metrics(spark, l, out, ckpt))
    got = {r.window_start: r for r in jobs.read_windows(spark, out).collect()}
    valid = event_plans.EventData(spark, sf001).valid
    full = valid.groupBy(F.window("timestamp", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")
    )
    for r in full.collect():
        if r.window_start in got:
            g = got[r.window_start]
            assert g.total_events <= r.n and g.unique_users <= r.u
    assert got  # windows were emitted


def test_payload_stream_equals_batch_ingest(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "event_payloads")
    out, ckpt = str(tmp_path / "ingested"), str(tmp_path / "ckpt")
    two_phase(spark, payloads, ["ingest_seq"], tmp_path, lambda l: jobs.run_payload_ingest(spark, l, out, ckpt))
    got = jobs.read_ingested(spark, out)
    want = checked_payloads(payloads).filter("is_valid").select(*STORE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    quarantined = jobs.read_quarantined(spark, out).count()
    assert got.count() + quarantined == payloads.count()


def test_payload_lanes_run_side_by_side_and_take_each_payload_once(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "event_payloads")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "ingested"), str(tmp_path / "ckpt")
    middle = payloads.count() // 2
    early = F.col("ingest_seq") < middle
    # The second landing brings a lane that the first run has not seen.
    for rows, lanes in ((payloads.filter(early), 2), (payloads.filter(~early), 3)):
        dealt = rows.withColumn("lane", F.col("ingest_seq") % lanes).repartition(1)
        dealt.write.mode("append").partitionBy("lane").option("maxRecordsPerFile", 100).parquet(landing)
        queries = jobs.run_payload_lanes(spark, landing, out, ckpt)
        assert len(queries) == lanes
        assert all(0 < p["numInputRows"] <= 100 for q in queries for p in q.recentProgress)
        starts = [min(p["timestamp"] for p in q.recentProgress) for q in queries]
        ends = [max(p["timestamp"] for p in q.recentProgress) for q in queries]
        assert max(starts) < min(ends)
    jobs.run_payload_lanes(spark, landing, out, ckpt)  # nothing new: a rerun changes nothing
    (tmp_path / "ingested" / "lane=9" / "_spark_metadata").mkdir(parents=True)  # a lane before its first commit
    got = jobs.read_ingested(spark, out)
    want = checked_payloads(payloads).filter("is_valid").select(*STORE_COLUMNS)
    same_frames(got, want)
    assert got.count() + jobs.read_quarantined(spark, out).count() == payloads.count()


def test_environment_settings():
    assert jobs.environment_settings("production") == {"batch_size": 1000, "window_minutes": 15, "trigger_seconds": 300}
    assert jobs.environment_settings("testing")["window_minutes"] == 1


def uid(i):
    return f"00000000-0000-0000-0000-{i:012d}"


def test_watermark_drops_only_late_rows(spark, tmp_path):
    batches = [
        [event(event_id=uid(1), timestamp=ts("2025-05-10 10:01:00"), created_at=ts("2025-05-10 10:01:01")),
         event(event_id=uid(2), timestamp=ts("2025-05-10 10:05:00"), created_at=ts("2025-05-10 10:05:01"))],
        [event(event_id=uid(3), timestamp=ts("2025-05-10 12:00:00"), created_at=ts("2025-05-10 12:00:01"))],
        # Made-up late arrivals: 10:07 is two hours behind 12:00 (late); 11:30 is within the hour (on time).
        [event(event_id=uid(4), timestamp=ts("2025-05-10 10:07:00"), created_at=ts("2025-05-10 12:10:00")),
         event(event_id=uid(5), timestamp=ts("2025-05-10 11:30:00"), created_at=ts("2025-05-10 12:10:01"))],
        # Another made-up late arrival, one batch later: past the watermark, so it is dropped.
        [event(event_id=uid(6), timestamp=ts("2025-05-10 10:09:00"), created_at=ts("2025-05-10 12:20:00"))],
    ]
    landing = tmp_path / "landing"
    for i, rows in enumerate(batches):
        folder = tmp_path / f"b{i}"
        table(spark, "raw_events", rows).coalesce(1).write.parquet(str(folder))
        (src,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        landing.mkdir(exist_ok=True)
        dst = landing / f"{i:04d}.parquet"
        dst.write_bytes((folder / src).read_bytes())
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_windowed_metrics(spark, str(landing), out, ckpt, files_per_batch=1)
    got = {r.window_start.strftime("%H:%M"): r.total_events for r in jobs.read_windows(spark, out).collect()}
    # On-time rows all count; the first late row may still count (Spark filters late input with the
    # previous batch's watermark), the one after it is dropped.
    assert got["12:00"] == 1 and got["11:30"] == 1
    assert 2 <= got["10:00"] <= 3


def test_state_partitions_restore_the_session_setting(spark, sf001, events_df, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing = tmp_path / "landing"
    land_in_order(events_df, ["created_at"], str(landing), 2)
    jobs.run_event_stats(spark, str(landing), out, ckpt, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = {r.event_type: r.event_count for r in jobs.current(spark, out, ["event_type"]).collect()}
    assert got == {r.event_type: r.event_count for r in event_plans.event_stats(spark, sf001).collect()}
    state = [d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]
    assert len(state) == 3


def test_a_file_dated_long_ago_is_still_read(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    for i, days_old in enumerate((0, 30)):
        folder = tmp_path / f"b{i}"
        table(spark, "raw_events", [event(event_id=uid(i))]).coalesce(1).write.parquet(str(folder))
        (src,) = folder.glob("*.parquet")
        (landing / f"{i}.parquet").write_bytes(src.read_bytes())
        landed_at = 1_700_000_000 - days_old * 86_400
        os.utime(landing / f"{i}.parquet", (landed_at, landed_at))
        jobs.run_event_stats(spark, str(landing), out, ckpt, state_partitions=2)
    totals = {r.event_count for r in jobs.current(spark, out, ["event_type"]).collect()}
    assert totals == {2}
