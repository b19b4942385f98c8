-- Completed revenue per payment method and day with its trailing 7-row mean.
WITH series AS (
  SELECT payment_method, order_date, sum(order_total) AS revenue
  FROM fct_orders WHERE is_completed GROUP BY payment_method, order_date
)
SELECT payment_method, order_date, revenue,
  avg(revenue) OVER (PARTITION BY payment_method ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS revenue_7row_ma
FROM series
