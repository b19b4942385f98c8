-- Per-customer lifetime value over completed fact rows, as of 2025-06-01.
SELECT
  customer_id,
  coalesce(sum(CASE WHEN is_completed THEN order_total END), 0) AS total_revenue,
  count(DISTINCT CASE WHEN is_completed THEN order_date END) AS total_completed_orders,
  avg(CASE WHEN is_completed THEN order_total END) AS avg_order_value,
  max(CASE WHEN is_completed THEN order_date END) AS last_purchase_date,
  date_diff('day', min(CASE WHEN is_completed THEN order_date END), max(CASE WHEN is_completed THEN order_date END))
    AS customer_lifetime_days,
  avg(CASE WHEN is_completed THEN order_total END) * count(DISTINCT CASE WHEN is_completed THEN order_date END) * 1.5
    AS predicted_ltv,
  DATE '2025-06-01' AS last_calculated_date
FROM fct_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
