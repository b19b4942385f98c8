-- Zero-filled hourly metrics of valid events for May 2025 (UTC).
WITH spine AS (
  SELECT generate_series AS hour
  FROM generate_series(TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-05-31 23:00:00+00', INTERVAL 1 HOUR)
), ev AS (
  SELECT *, date_trunc('hour', "timestamp") AS hour FROM valid_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-06-01 00:00:00+00'
), counts AS (
  SELECT hour, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         coalesce(sum(coalesce(price * coalesce(quantity, 1), 0)) FILTER (WHERE event_type = 'purchase'), 0) AS total_revenue
  FROM ev GROUP BY hour
), spans AS (
  SELECT hour, avg(span) AS avg_session_duration
  FROM (SELECT hour, session_id, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span
        FROM ev WHERE session_id IS NOT NULL GROUP BY hour, session_id)
  GROUP BY hour
)
SELECT s.hour, coalesce(c.total_events, 0) AS total_events, coalesce(c.unique_users, 0) AS unique_users,
       coalesce(c.page_views, 0) AS page_views, coalesce(c.purchases, 0) AS purchases,
       coalesce(c.total_revenue, 0) AS total_revenue, p.avg_session_duration
FROM spine s LEFT JOIN counts c USING (hour) LEFT JOIN spans p USING (hour)
