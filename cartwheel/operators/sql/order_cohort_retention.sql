-- Customers per first-order month and how many place a completed order in each later month.
WITH first AS (SELECT customer_id, CAST(min(date_trunc('month', order_date)) AS DATE) AS cohort_month FROM stg_orders GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month),
active AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, a.order_month) AS months_since_first_order, count(*) AS active_customers
  FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM stg_orders WHERE is_completed) a
  JOIN first f USING (customer_id)
  GROUP BY 1, 2
)
SELECT s.cohort_month, a.months_since_first_order, s.cohort_customers, coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0) / s.cohort_customers AS retention_rate
FROM sizes s LEFT JOIN active a USING (cohort_month)
