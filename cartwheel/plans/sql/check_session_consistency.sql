-- Fewer than five sessions carry more than one distinct user.
WITH s AS (SELECT session_id, count(DISTINCT user_id) AS users FROM raw_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT 'raw_events.session_consistency' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE users > 1) AS rows_failed, 'error' AS severity, count(*) FILTER (WHERE users > 1) < 5 AS passed
FROM s
