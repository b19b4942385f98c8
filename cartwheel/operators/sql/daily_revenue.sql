-- Per order date: order counts and completed revenue with fixed breakdowns.
SELECT
  order_date AS date_day,
  count(*) AS total_orders,
  count(*) FILTER (WHERE is_completed) AS completed_orders,
  coalesce(sum(order_total) FILTER (WHERE is_completed), 0) AS total_revenue,
  coalesce(sum(order_subtotal) FILTER (WHERE is_completed), 0) AS total_subtotal,
  coalesce(sum(shipping_cost) FILTER (WHERE is_completed), 0) AS total_shipping,
  avg(order_total) FILTER (WHERE is_completed) AS avg_order_value,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'credit_card'), 0) AS revenue_credit_card,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'paypal'), 0) AS revenue_paypal,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'debit_card'), 0) AS revenue_debit_card,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND customer_segment = 'premium'), 0) AS revenue_premium,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND customer_segment = 'enterprise'), 0) AS revenue_enterprise,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND customer_segment = 'standard'), 0) AS revenue_standard,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND country_code = 'USA'), 0) AS revenue_usa,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND country_code = 'UK'), 0) AS revenue_uk
FROM fct_orders
GROUP BY order_date
