-- Real order lines of completed orders priced against staged products.
SELECT
  l.order_id, l.line_number, l.product_id, l.quantity, p.unit_price, p.cost_per_unit,
  l.quantity * p.unit_price AS line_item_revenue,
  l.quantity * p.cost_per_unit AS line_item_cost,
  l.quantity * (p.unit_price - p.cost_per_unit) AS line_item_profit
FROM order_lines l JOIN stg_products p USING (product_id)
WHERE l.order_id IN (SELECT order_id FROM stg_orders WHERE is_completed)
