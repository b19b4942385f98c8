-- The hourly-metrics expectation suite over May 2025.
WITH checks AS (
  SELECT 'hourly_metrics.row_count' AS check_name, count(*) AS rows_checked,
         CASE WHEN count(*) BETWEEN 1 AND 100000000 THEN 0 ELSE 1 END AS rows_failed FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.hour.not_null', count(*), count(*) FILTER (WHERE hour IS NULL) FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.total_events.between', count(total_events),
    count(*) FILTER (WHERE total_events < 0 OR total_events > 1000000) FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.unique_users.between', count(unique_users),
    count(*) FILTER (WHERE unique_users < 0 OR unique_users > 100000) FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.total_revenue.between', count(total_revenue),
    count(*) FILTER (WHERE total_revenue < 0 OR total_revenue > 10000000) FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.avg_session_duration.between', count(avg_session_duration),
    count(*) FILTER (WHERE avg_session_duration < 0 OR avg_session_duration > 86400) FROM hourly_metrics
  UNION ALL SELECT 'hourly_metrics.total_events>=purchases', count(*), count(*) FILTER (WHERE total_events < purchases)
    FROM hourly_metrics WHERE total_events IS NOT NULL AND purchases IS NOT NULL
  UNION ALL SELECT 'hourly_metrics.total_events>=unique_users', count(*), count(*) FILTER (WHERE total_events < unique_users)
    FROM hourly_metrics WHERE total_events IS NOT NULL AND unique_users IS NOT NULL
)
SELECT check_name, rows_checked, rows_failed, 'error' AS severity, rows_failed = 0 AS passed FROM checks
