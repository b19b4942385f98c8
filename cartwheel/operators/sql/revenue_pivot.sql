-- Completed revenue per day, one zero-filled column per payment method.
SELECT
  order_date AS date_day,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'credit_card'), 0) AS revenue_credit_card,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'debit_card'), 0) AS revenue_debit_card,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'paypal'), 0) AS revenue_paypal,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'bitcoin'), 0) AS revenue_bitcoin,
  coalesce(sum(order_total) FILTER (WHERE is_completed AND payment_method = 'unknown'), 0) AS revenue_unknown
FROM fct_orders
GROUP BY order_date
