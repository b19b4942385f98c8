-- Row counts of the five tables the event job writes.
SELECT 'enrich_events' AS table_name, count(*) AS row_count FROM enrich_events
UNION ALL SELECT 'user_sessions', count(*) FROM user_sessions
UNION ALL SELECT 'product_interactions', count(*) FROM product_interactions
UNION ALL SELECT 'product_metrics', count(*) FROM product_metrics
UNION ALL SELECT 'hourly_metrics', count(*) FROM hourly_metrics
