-- Completed fact revenue against incrementally maintained daily revenue.
WITH e AS (SELECT coalesce(sum(order_total), 0) AS expected FROM fct_orders WHERE is_completed),
a AS (SELECT coalesce(sum(total_revenue), 0) AS actual FROM daily_revenue_incremental)
SELECT 'daily_revenue.reconcile' AS check_name, e.expected, a.actual,
       CASE WHEN e.expected <> 0 THEN abs(e.expected - a.actual) / e.expected END AS relative_difference,
       'error' AS severity,
       coalesce(CASE WHEN e.expected <> 0 THEN abs(e.expected - a.actual) / e.expected END < 0.05, false) AS passed
FROM e, a
