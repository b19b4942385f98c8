-- Customer dimension with hashed key and value, activity and return flags.
SELECT
  md5(CAST(customer_id AS VARCHAR)) AS customer_key,
  customer_id, full_name, email, signup_date, country_code, customer_segment, total_orders, completed_orders,
  cancelled_orders, returned_orders, lifetime_value, avg_order_value, first_order_date, last_order_date,
  customer_lifetime_days, value_segment, customer_status, payment_methods_used, return_rate,
  lifetime_value >= 10000 AS is_high_value,
  customer_status = 'active' AS is_active,
  return_rate > 0.2 AS is_high_return_customer
FROM int_customer_orders
