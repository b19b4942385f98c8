-- Hourly events are at least purchases and at least unique users.
SELECT 'hourly_metrics.total_events>=purchases' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE total_events < purchases) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE total_events < purchases) = 0 AS passed
FROM hourly_metrics WHERE total_events IS NOT NULL AND purchases IS NOT NULL
UNION ALL
SELECT 'hourly_metrics.total_events>=unique_users', count(*), count(*) FILTER (WHERE total_events < unique_users), 'error',
       count(*) FILTER (WHERE total_events < unique_users) = 0
FROM hourly_metrics WHERE total_events IS NOT NULL AND unique_users IS NOT NULL
