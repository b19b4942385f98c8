-- Orders of 2025-05-31 with the attributes of the product their subtotal band names.
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.payment_method, o.order_total, o.order_subtotal,
       o.pid AS product_id, p.product_name, p.category, p.price_category, p.unit_price
FROM (SELECT *, CAST(CASE WHEN order_subtotal >= 1000 THEN 101 WHEN order_subtotal >= 500 THEN 108
                          WHEN order_subtotal >= 300 THEN 109 WHEN order_subtotal >= 100 THEN 107 ELSE 102 END AS BIGINT) AS pid
      FROM stg_orders WHERE order_date = DATE '2025-05-31') o
LEFT JOIN stg_products p ON p.product_id = o.pid
