-- Lifetime value as of 2025-04-30 from early orders, then customers with rows on or after that day recomputed as of 2025-06-01.
WITH cut AS (SELECT min(order_id) AS c FROM fct_orders WHERE order_date >= DATE '2025-05-01'),
load1 AS (SELECT * FROM fct_orders WHERE ((SELECT c FROM cut) IS NULL OR order_id < (SELECT c FROM cut)) AND customer_id IS NOT NULL),
changed AS (SELECT DISTINCT customer_id FROM fct_orders WHERE order_date >= DATE '2025-04-30' AND customer_id IS NOT NULL),
tagged AS (
  SELECT *, DATE '2025-04-30' AS as_of FROM load1 WHERE customer_id NOT IN (SELECT customer_id FROM changed)
  UNION ALL
  SELECT *, DATE '2025-06-01' FROM fct_orders WHERE customer_id IN (SELECT customer_id FROM changed)
)
SELECT customer_id,
  coalesce(sum(order_total) FILTER (WHERE is_completed), 0) AS total_revenue,
  count(DISTINCT order_date) FILTER (WHERE is_completed) AS total_completed_orders,
  avg(order_total) FILTER (WHERE is_completed) AS avg_order_value,
  max(order_date) FILTER (WHERE is_completed) AS last_purchase_date,
  date_diff('day', min(order_date) FILTER (WHERE is_completed), max(order_date) FILTER (WHERE is_completed)) AS customer_lifetime_days,
  avg(order_total) FILTER (WHERE is_completed) * count(DISTINCT order_date) FILTER (WHERE is_completed) * 1.5 AS predicted_ltv,
  max(as_of) AS last_calculated_date
FROM tagged
GROUP BY customer_id
