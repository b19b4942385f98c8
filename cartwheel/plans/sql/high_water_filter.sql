-- Staged orders after the last order date of a target holding orders up to 2025-04-30.
SELECT * FROM stg_orders
WHERE order_date > coalesce((SELECT max(order_date) FROM stg_orders WHERE order_date <= DATE '2025-04-30'), DATE '0001-01-01')
