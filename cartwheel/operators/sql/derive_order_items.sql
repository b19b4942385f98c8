-- One synthetic line per completed order; product and quantity from subtotal bands.
SELECT
  order_id, customer_id, order_date,
  CAST(CASE WHEN order_subtotal >= 1000 THEN 101 WHEN order_subtotal >= 500 THEN 108
            WHEN order_subtotal >= 300 THEN 109 WHEN order_subtotal >= 100 THEN 107 ELSE 102 END AS BIGINT) AS product_id,
  CAST(CASE WHEN order_subtotal >= 500 THEN 1 ELSE round_even(order_subtotal / 50, 0) + 1 END AS INTEGER) AS quantity,
  order_total, payment_method
FROM stg_orders
WHERE is_completed
