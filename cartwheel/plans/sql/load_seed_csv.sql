-- Raw orders as read back from a CSV seed: empty text becomes NULL.
SELECT order_id, customer_id, order_date, nullif(order_status, '') AS order_status,
       nullif(payment_method, '') AS payment_method, order_total, shipping_cost
FROM raw_orders
