-- Derived order lines priced against staged products.
SELECT
  i.order_id, i.customer_id, i.order_date, i.product_id, p.product_name, p.category, p.price_category,
  i.quantity, p.unit_price, p.cost_per_unit,
  i.quantity * p.unit_price AS line_item_revenue,
  i.quantity * p.cost_per_unit AS line_item_cost,
  i.quantity * (p.unit_price - p.cost_per_unit) AS line_item_profit,
  i.order_total, i.payment_method
FROM derive_order_items i JOIN stg_products p USING (product_id)
