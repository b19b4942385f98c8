-- Every high-value customer has an order in the fact.
SELECT 'dim_customers.high_value_has_orders' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM fct_orders WHERE customer_id IS NOT NULL)) AS rows_failed,
       'error' AS severity,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM fct_orders WHERE customer_id IS NOT NULL)) = 0 AS passed
FROM dim_customers WHERE is_high_value
