-- Column tests of the dimension, fact and metric tables.
WITH dk AS (SELECT customer_key, count(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key),
di AS (SELECT customer_id, count(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
dc AS (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY customer_id),
fk AS (SELECT order_key, count(*) AS n FROM fct_orders WHERE order_key IS NOT NULL GROUP BY order_key),
fi AS (SELECT order_id, count(*) AS n FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id),
lc AS (SELECT customer_id, count(*) AS n FROM customer_lifetime_value WHERE customer_id IS NOT NULL GROUP BY customer_id),
dd AS (SELECT date_day, count(*) AS n FROM daily_revenue WHERE date_day IS NOT NULL GROUP BY date_day),
checks AS (
  SELECT 'dim_customers.customer_key.not_null' AS check_name, count(*) AS rows_checked,
         count(*) FILTER (WHERE customer_key IS NULL) AS rows_failed FROM dim_customers
  UNION ALL SELECT 'dim_customers.customer_key.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM dk
  UNION ALL SELECT 'dim_customers.customer_id.not_null', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customers
  UNION ALL SELECT 'dim_customers.customer_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM di
  UNION ALL SELECT 'dim_customers.customer_id.unique_combination', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM dc
  UNION ALL SELECT 'dim_customers.lifetime_value.not_null', count(*), count(*) FILTER (WHERE lifetime_value IS NULL) FROM dim_customers
  UNION ALL SELECT 'dim_customers.lifetime_value.between', count(lifetime_value), count(*) FILTER (WHERE lifetime_value < 0) FROM dim_customers
  UNION ALL SELECT 'fct_orders.order_key.not_null', count(*), count(*) FILTER (WHERE order_key IS NULL) FROM fct_orders
  UNION ALL SELECT 'fct_orders.order_key.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM fk
  UNION ALL SELECT 'fct_orders.order_id.not_null', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM fct_orders
  UNION ALL SELECT 'fct_orders.order_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM fi
  UNION ALL SELECT 'fct_orders.customer_key.not_null', count(*), count(*) FILTER (WHERE customer_key IS NULL) FROM fct_orders
  UNION ALL SELECT 'fct_orders.customer_key.relationships', count(customer_key),
    count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) FROM fct_orders
  UNION ALL SELECT 'fct_orders.order_total.not_null', count(*), count(*) FILTER (WHERE order_total IS NULL) FROM fct_orders
  UNION ALL SELECT 'fct_orders.order_total.between', count(order_total), count(*) FILTER (WHERE order_total < 0) FROM fct_orders
  UNION ALL SELECT 'customer_lifetime_value.customer_id.not_null', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM customer_lifetime_value
  UNION ALL SELECT 'customer_lifetime_value.customer_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM lc
  UNION ALL SELECT 'customer_lifetime_value.total_revenue.not_null', count(*), count(*) FILTER (WHERE total_revenue IS NULL) FROM customer_lifetime_value
  UNION ALL SELECT 'daily_revenue.date_day.not_null', count(*), count(*) FILTER (WHERE date_day IS NULL) FROM daily_revenue
  UNION ALL SELECT 'daily_revenue.date_day.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM dd
  UNION ALL SELECT 'daily_revenue.total_revenue.not_null', count(*), count(*) FILTER (WHERE total_revenue IS NULL) FROM daily_revenue
)
SELECT check_name, rows_checked, rows_failed, 'error' AS severity, rows_failed = 0 AS passed FROM checks
