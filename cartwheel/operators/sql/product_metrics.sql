-- Per product and UTC day of valid May 2025 events.
SELECT product_id, CAST("timestamp" AS DATE) AS event_date,
       first(category ORDER BY "timestamp", event_id) FILTER (WHERE category IS NOT NULL) AS category,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(coalesce(price * coalesce(quantity, 1), 0)) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
       CASE WHEN count(*) FILTER (WHERE event_type = 'page_view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'page_view')
            ELSE 0 END AS conversion_rate
FROM valid_events
WHERE product_id IS NOT NULL
  AND "timestamp" >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY product_id, CAST("timestamp" AS DATE)
