-- Column tests of the three staging models, as of 2025-06-01.
WITH cu AS (SELECT customer_id, count(*) AS n FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
ou AS (SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id),
pu AS (SELECT product_id, count(*) AS n FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id),
checks AS (
  SELECT 'stg_customers.customer_id.not_null' AS check_name, count(*) AS rows_checked, count(*) FILTER (WHERE customer_id IS NULL) AS rows_failed FROM stg_customers
  UNION ALL SELECT 'stg_customers.customer_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM cu
  UNION ALL SELECT 'stg_customers.email.not_null', count(*), count(*) FILTER (WHERE email IS NULL) FROM stg_customers
  UNION ALL SELECT 'stg_customers.email.regex', count(email),
    count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+')) FROM stg_customers
  UNION ALL SELECT 'stg_customers.signup_date.not_null', count(*), count(*) FILTER (WHERE signup_date IS NULL) FROM stg_customers
  UNION ALL SELECT 'stg_customers.signup_date.between', count(signup_date),
    count(*) FILTER (WHERE signup_date < DATE '2020-01-01' OR signup_date > DATE '2025-06-01') FROM stg_customers
  UNION ALL SELECT 'stg_customers.customer_segment.accepted_values', count(customer_segment),
    count(*) FILTER (WHERE customer_segment NOT IN ('standard', 'premium', 'enterprise')) FROM stg_customers
  UNION ALL SELECT 'stg_orders.order_id.not_null', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_orders.order_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ou
  UNION ALL SELECT 'stg_orders.customer_id.not_null', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_orders.customer_id.relationships', count(customer_id),
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)) FROM stg_orders
  UNION ALL SELECT 'stg_orders.order_total.not_null', count(*), count(*) FILTER (WHERE order_total IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_orders.order_total.between', count(order_total),
    count(*) FILTER (WHERE order_total < 0 OR order_total > 1000000) FROM stg_orders
  UNION ALL SELECT 'stg_orders.order_status.accepted_values', count(order_status),
    count(*) FILTER (WHERE order_status NOT IN ('completed', 'cancelled', 'shipped', 'returned', 'pending')) FROM stg_orders
  UNION ALL SELECT 'stg_products.product_id.not_null', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
  UNION ALL SELECT 'stg_products.product_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM pu
  UNION ALL SELECT 'stg_products.unit_price.not_null', count(*), count(*) FILTER (WHERE unit_price IS NULL) FROM stg_products
  UNION ALL SELECT 'stg_products.unit_price.between', count(unit_price), count(*) FILTER (WHERE unit_price < 0) FROM stg_products
  UNION ALL SELECT 'stg_products.profit_margin_percentage.between', count(profit_margin_percentage),
    count(*) FILTER (WHERE profit_margin_percentage < 0 OR profit_margin_percentage > 100) FROM stg_products
)
SELECT check_name, rows_checked, rows_failed, 'error' AS severity, rows_failed = 0 AS passed FROM checks
