-- Order fact: staged orders with customer attributes, date parts and line-item totals.
SELECT
  md5(CAST(o.order_id AS VARCHAR)) AS order_key,
  o.order_id, d.customer_key, o.customer_id, o.order_date,
  year(o.order_date) AS order_year, month(o.order_date) AS order_month, day(o.order_date) AS order_day,
  dayofweek(o.order_date) AS order_day_of_week,
  o.order_status, o.payment_method, d.customer_segment, d.country_code,
  o.order_total, o.order_subtotal, o.shipping_cost,
  coalesce(t.total_line_item_revenue, 0) AS line_item_revenue,
  coalesce(t.total_line_item_cost, 0) AS line_item_cost,
  coalesce(t.total_line_item_profit, 0) AS line_item_profit,
  CASE WHEN o.order_subtotal > 0 THEN o.shipping_cost / o.order_subtotal ELSE 0 END AS shipping_to_subtotal_ratio,
  coalesce(t.distinct_products, 0) AS distinct_products_count,
  o.is_completed, o.is_cancelled, o.is_returned
FROM stg_orders o
LEFT JOIN dim_customers d USING (customer_id)
LEFT JOIN order_item_totals t USING (order_id)
