-- Staged orders: decoded payment method, subtotal and never-NULL status flags.
SELECT
  order_id, customer_id, order_date,
  lower(trim(order_status, ' ')) AS order_status,
  CASE lower(trim(payment_method, ' '))
    WHEN 'cc' THEN 'credit_card' WHEN 'db' THEN 'debit_card'
    WHEN 'pp' THEN 'paypal' WHEN 'bc' THEN 'bitcoin' ELSE 'unknown' END AS payment_method,
  order_total, shipping_cost,
  CAST(order_total - shipping_cost AS DECIMAL(11,2)) AS order_subtotal,
  coalesce(lower(trim(order_status, ' ')) = 'completed', false) AS is_completed,
  coalesce(lower(trim(order_status, ' ')) = 'cancelled', false) AS is_cancelled,
  coalesce(lower(trim(order_status, ' ')) = 'returned', false) AS is_returned
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_total >= 0
