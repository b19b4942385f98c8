-- stg_customers.email matches the email pattern as a whole.
SELECT 'stg_customers.email.regex' AS check_name, count(email) AS rows_checked,
       count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+')) AS rows_failed,
       'error' AS severity,
       count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+')) = 0 AS passed
FROM stg_customers
