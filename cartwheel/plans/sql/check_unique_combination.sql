-- (order_id, line_number) of order_lines is unique; NULL parts compare like values.
WITH k AS (SELECT order_id, line_number, count(*) AS n FROM order_lines GROUP BY order_id, line_number)
SELECT 'order_lines.order_id+line_number.unique_combination' AS check_name, coalesce(sum(n), 0) AS rows_checked,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_failed, count(*) FILTER (WHERE n > 1) AS duplicate_values,
       'error' AS severity, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS passed
FROM k
