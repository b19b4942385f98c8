-- Fewer than 1% of purchases lack a product or a price.
SELECT 'raw_events.purchase_completeness' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE product_id IS NULL OR price IS NULL) AS rows_failed,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE product_id IS NULL OR price IS NULL) / count(*) END AS failure_rate,
       'error' AS severity,
       coalesce(count(*) FILTER (WHERE product_id IS NULL OR price IS NULL) / nullif(count(*), 0) < 0.01, true) AS passed
FROM raw_events WHERE event_type = 'purchase'
