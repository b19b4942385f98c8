-- raw_events.event_id has no NULLs.
SELECT 'raw_events.event_id.not_null' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE event_id IS NULL) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE event_id IS NULL) = 0 AS passed
FROM raw_events
