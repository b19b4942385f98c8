-- Customers, lifetime value and orders per value segment and churn status (each customer once).
WITH c AS (
  SELECT customer_id, value_segment, customer_status, max(lifetime_value) AS v, max(total_orders) AS o
  FROM int_customer_orders GROUP BY customer_id, value_segment, customer_status
)
SELECT value_segment, customer_status, count(*) AS customers, sum(v) AS total_lifetime_value,
       sum(v) / count(*) AS avg_lifetime_value, sum(o) AS total_orders
FROM c GROUP BY value_segment, customer_status
