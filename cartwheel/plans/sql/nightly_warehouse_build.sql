-- Row counts of the nine warehouse models after a first build.
SELECT 'stg_customers' AS model_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'int_customer_orders', count(*) FROM int_customer_orders
UNION ALL SELECT 'int_order_items', count(*) FROM int_order_items
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM customer_lifetime_value
UNION ALL SELECT 'daily_revenue', count(*) FROM daily_revenue
