-- Per session of valid events: size, purchases, revenue, span and first known attributes.
SELECT session_id, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(coalesce(price * coalesce(quantity, 1), 0)) FILTER (WHERE event_type = 'purchase'), 0) AS total_revenue,
       min("timestamp") AS session_start, max("timestamp") AS session_end,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_seconds,
       first(user_id ORDER BY "timestamp", event_id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       first(device_type ORDER BY "timestamp", event_id) FILTER (WHERE device_type IS NOT NULL) AS device_type,
       first(country ORDER BY "timestamp", event_id) FILTER (WHERE country IS NOT NULL) AS country
FROM valid_events
GROUP BY session_id
