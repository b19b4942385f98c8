-- Column tests of the intermediate models.
WITH cu AS (SELECT customer_id, count(*) AS n FROM int_customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
checks AS (
  SELECT 'int_customer_orders.customer_id.not_null' AS check_name, count(*) AS rows_checked,
         count(*) FILTER (WHERE customer_id IS NULL) AS rows_failed FROM int_customer_orders
  UNION ALL SELECT 'int_customer_orders.customer_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM cu
  UNION ALL SELECT 'int_customer_orders.lifetime_value.between', count(lifetime_value),
    count(*) FILTER (WHERE lifetime_value < 0) FROM int_customer_orders
  UNION ALL SELECT 'int_customer_orders.return_rate.between', count(return_rate),
    count(*) FILTER (WHERE return_rate < 0 OR return_rate > 1) FROM int_customer_orders
  UNION ALL SELECT 'int_order_items.order_id.not_null', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM int_order_items
  UNION ALL SELECT 'int_order_items.product_id.not_null', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM int_order_items
)
SELECT check_name, rows_checked, rows_failed, 'error' AS severity, rows_failed = 0 AS passed FROM checks
