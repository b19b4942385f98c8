-- order_lines.quantity values are even.
SELECT 'order_lines.quantity.is_even' AS check_name, count(quantity) AS rows_checked,
       count(*) FILTER (WHERE quantity % 2 <> 0) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE quantity % 2 <> 0) = 0 AS passed
FROM order_lines
