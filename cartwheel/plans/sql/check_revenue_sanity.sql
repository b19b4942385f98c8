-- No negative hourly revenue (error), none above 1,000,000 (warning).
SELECT 'hourly_metrics.total_revenue.not_negative' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE total_revenue < 0) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE total_revenue < 0) = 0 AS passed
FROM hourly_metrics WHERE total_revenue IS NOT NULL
UNION ALL
SELECT 'hourly_metrics.total_revenue.plausible', count(*), count(*) FILTER (WHERE total_revenue > 1000000), 'warning',
       count(*) FILTER (WHERE total_revenue > 1000000) = 0
FROM hourly_metrics WHERE total_revenue IS NOT NULL
