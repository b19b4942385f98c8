-- Session funnel per UTC day and device category over valid May 2025 events.
WITH s AS (
  SELECT event_date, device_category, session_id,
         bool_or(event_type = 'page_view') AS viewed, bool_or(event_type = 'page_view') AND bool_or(event_type = 'add_to_cart') AS carted,
         bool_or(event_type = 'page_view') AND bool_or(event_type = 'add_to_cart') AND bool_or(event_type = 'purchase') AS purchased
  FROM enrich_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-06-01 00:00:00+00'
  GROUP BY event_date, device_category, session_id
)
SELECT event_date, device_category, count(*) AS sessions, count(*) FILTER (WHERE viewed) AS viewing_sessions,
       count(*) FILTER (WHERE carted) AS cart_sessions, count(*) FILTER (WHERE purchased) AS purchase_sessions,
       count(*) FILTER (WHERE carted) / nullif(count(*) FILTER (WHERE viewed), 0) AS view_to_cart_rate,
       count(*) FILTER (WHERE purchased) / nullif(count(*) FILTER (WHERE carted), 0) AS cart_to_purchase_rate
FROM s GROUP BY event_date, device_category
