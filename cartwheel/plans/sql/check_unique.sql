-- No non-NULL raw_events.event_id occurs twice.
WITH k AS (SELECT event_id, count(*) AS n FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT 'raw_events.event_id.unique' AS check_name, coalesce(sum(n), 0) AS rows_checked,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_failed, count(*) FILTER (WHERE n > 1) AS duplicate_values,
       'error' AS severity, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS passed
FROM k
