-- The newest ingested event is at most 24 hours old at 2025-06-05 00:00 UTC.
SELECT 'raw_events.created_at.freshness' AS check_name, count(*) AS rows_checked, max(created_at) AS newest,
       (epoch_us(TIMESTAMPTZ '2025-06-05 00:00:00+00') - epoch_us(max(created_at))) / 3600000000.0 AS age_hours,
       'warning' AS severity,
       coalesce((epoch_us(TIMESTAMPTZ '2025-06-05 00:00:00+00') - epoch_us(max(created_at))) / 3600000000.0 <= 24, false) AS passed
FROM raw_events
