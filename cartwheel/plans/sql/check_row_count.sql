-- The order fact holds 10 to 100,000,000 rows.
SELECT 'fct_orders.row_count' AS check_name, count(*) AS rows_checked,
       CASE WHEN count(*) BETWEEN 10 AND 100000000 THEN 0 ELSE 1 END AS rows_failed, 'error' AS severity,
       count(*) BETWEEN 10 AND 100000000 AS passed
FROM fct_orders
