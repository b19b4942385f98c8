-- At least 95% of events are ingested within 300 seconds of their event time.
SELECT 'raw_events.ingest_latency' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us("timestamp") > 300000000) AS rows_failed,
       (count(*) - count(*) FILTER (WHERE epoch_us(created_at) - epoch_us("timestamp") > 300000000)) / nullif(count(*), 0) AS on_time_share,
       'warning' AS severity,
       coalesce((count(*) - count(*) FILTER (WHERE epoch_us(created_at) - epoch_us("timestamp") > 300000000)) / nullif(count(*), 0) >= 0.95, false) AS passed
FROM raw_events WHERE "timestamp" IS NOT NULL
