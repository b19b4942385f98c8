-- Per customer: distinct orders by status, completed revenue, dates and payment methods used.
SELECT
  customer_id,
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT CASE WHEN is_completed THEN order_id END) AS completed_orders,
  count(DISTINCT CASE WHEN is_cancelled THEN order_id END) AS cancelled_orders,
  count(DISTINCT CASE WHEN is_returned THEN order_id END) AS returned_orders,
  CAST(coalesce(sum(CASE WHEN is_completed THEN order_total END), 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(coalesce(sum(CASE WHEN is_completed THEN order_subtotal END), 0) AS DECIMAL(21,2)) AS total_subtotal,
  CAST(coalesce(sum(CASE WHEN is_completed THEN shipping_cost END), 0) AS DECIMAL(20,2)) AS total_shipping,
  avg(CASE WHEN is_completed THEN order_total END) AS avg_order_value,
  min(order_date) AS first_order_date,
  max(order_date) AS last_order_date,
  CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_lifetime_days,
  array_to_string(list_sort(list_distinct(list(payment_method))), ', ') AS payment_methods_used
FROM stg_orders
GROUP BY customer_id
