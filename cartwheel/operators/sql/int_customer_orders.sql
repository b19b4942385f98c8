-- Every staged customer with order aggregates and value, status and return-rate classification.
SELECT
  c.customer_id, c.full_name, c.email, c.signup_date, c.country_code, c.customer_segment,
  coalesce(a.total_orders, 0) AS total_orders,
  coalesce(a.completed_orders, 0) AS completed_orders,
  coalesce(a.cancelled_orders, 0) AS cancelled_orders,
  coalesce(a.returned_orders, 0) AS returned_orders,
  coalesce(a.total_revenue, 0) AS lifetime_value,
  coalesce(a.total_subtotal, 0) AS lifetime_subtotal,
  coalesce(a.total_shipping, 0) AS lifetime_shipping,
  coalesce(a.avg_order_value, 0) AS avg_order_value,
  a.first_order_date, a.last_order_date, a.payment_methods_used,
  coalesce(a.customer_lifetime_days, 0) AS customer_lifetime_days,
  CASE WHEN coalesce(a.total_revenue, 0) >= 10000 THEN 'high_value'
       WHEN coalesce(a.total_revenue, 0) >= 1000 THEN 'medium_value' ELSE 'low_value' END AS value_segment,
  CASE WHEN coalesce(a.total_orders, 0) = 0 THEN 'never_ordered'
       WHEN date_diff('day', a.last_order_date, DATE '2025-06-01') > 90 THEN 'at_risk'
       WHEN date_diff('day', a.last_order_date, DATE '2025-06-01') > 30 THEN 'declining'
       ELSE 'active' END AS customer_status,
  CASE WHEN coalesce(a.completed_orders, 0) > 0 THEN a.returned_orders / a.completed_orders ELSE 0.0 END
    AS return_rate
FROM stg_customers c LEFT JOIN customer_order_aggregates a USING (customer_id)
