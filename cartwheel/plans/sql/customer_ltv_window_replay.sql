-- Monthly windowed lifetime value: each customer's row from the last monthly run that saw any of its rows.
WITH ends AS (
  SELECT r, e, lag(e) OVER (ORDER BY r) AS prev_e FROM (
    SELECT row_number() OVER (ORDER BY d) AS r, last_day(d) AS e
    FROM generate_series(DATE '2019-01-01', DATE '2025-05-01', INTERVAL 1 MONTH) g(d))
), tagged AS (
  SELECT f.*, ends.r, ends.e
  FROM fct_orders f JOIN ends
    ON f.order_date <= ends.e AND (ends.prev_e IS NULL OR f.order_date >= ends.prev_e)
  WHERE f.customer_id IS NOT NULL
), last_run AS (SELECT customer_id, max(r) AS r FROM tagged GROUP BY customer_id)
SELECT t.customer_id,
  coalesce(sum(order_total) FILTER (WHERE is_completed), 0) AS total_revenue,
  count(DISTINCT order_date) FILTER (WHERE is_completed) AS total_completed_orders,
  avg(order_total) FILTER (WHERE is_completed) AS avg_order_value,
  max(order_date) FILTER (WHERE is_completed) AS last_purchase_date,
  date_diff('day', min(order_date) FILTER (WHERE is_completed), max(order_date) FILTER (WHERE is_completed)) AS customer_lifetime_days,
  avg(order_total) FILTER (WHERE is_completed) * count(DISTINCT order_date) FILTER (WHERE is_completed) * 1.5 AS predicted_ltv,
  max(t.e) AS last_calculated_date
FROM tagged t JOIN last_run l ON t.customer_id = l.customer_id AND t.r = l.r
GROUP BY t.customer_id
