-- Customers to date and new sign-ups on 2025-05-31 per country and segment.
SELECT DATE '2025-05-31' AS run_date, country_code, customer_segment,
       count(DISTINCT customer_id) AS customers_to_date,
       count(DISTINCT customer_id) FILTER (WHERE signup_date = DATE '2025-05-31') AS new_signups
FROM stg_customers WHERE signup_date <= DATE '2025-05-31'
GROUP BY country_code, customer_segment
