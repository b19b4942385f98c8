-- stg_orders.order_status is one of the accepted statuses; report the others.
SELECT 'stg_orders.order_status.accepted_values' AS check_name, count(order_status) AS rows_checked,
       count(*) FILTER (WHERE order_status NOT IN ('completed', 'cancelled', 'shipped', 'returned', 'pending')) AS rows_failed,
       coalesce(list_sort(list_distinct(list(order_status) FILTER (
         WHERE order_status NOT IN ('completed', 'cancelled', 'shipped', 'returned', 'pending')))), []::VARCHAR[]) AS unexpected_values,
       'error' AS severity,
       count(*) FILTER (WHERE order_status NOT IN ('completed', 'cancelled', 'shipped', 'returned', 'pending')) = 0 AS passed
FROM stg_orders
