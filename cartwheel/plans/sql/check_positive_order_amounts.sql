-- Completed fact orders have a positive total.
SELECT 'fct_orders.positive_order_amounts' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE order_total <= 0) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE order_total <= 0) = 0 AS passed
FROM fct_orders WHERE is_completed
