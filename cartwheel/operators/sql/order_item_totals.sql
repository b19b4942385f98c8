-- Per-order totals of priced order lines.
SELECT
  order_id,
  sum(line_item_revenue) AS total_line_item_revenue,
  sum(line_item_cost) AS total_line_item_cost,
  sum(line_item_profit) AS total_line_item_profit,
  count(DISTINCT product_id) AS distinct_products
FROM int_order_items
GROUP BY order_id
