-- Hourly metrics of every hour holding a valid event, whatever its date.
WITH ev AS (SELECT *, date_trunc('hour', "timestamp") AS hour FROM valid_events),
counts AS (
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
SELECT c.*, s.avg_session_duration FROM counts c LEFT JOIN spans s USING (hour)
