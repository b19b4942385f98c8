-- Event times against 2025-06-05 00:00 UTC: future beyond 1 hour (error), older than 365 days (warning).
SELECT 'raw_events.timestamp.not_future' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2025-06-05 01:00:00+00') AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2025-06-05 01:00:00+00') = 0 AS passed
FROM raw_events WHERE "timestamp" IS NOT NULL
UNION ALL
SELECT 'raw_events.timestamp.not_stale', count(*),
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-06-05 00:00:00+00'), 'warning',
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-06-05 00:00:00+00') = 0
FROM raw_events WHERE "timestamp" IS NOT NULL
