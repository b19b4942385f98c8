-- Type-2 history: one version per customer and change time.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY email DESC NULLS LAST,
             country DESC NULLS LAST, customer_segment DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
    FROM customer_updates WHERE updated_at IS NOT NULL
  ) WHERE rn = 1
), linked AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS next_change FROM v
)
SELECT customer_id, first_name, last_name, email, country, customer_segment, updated_at AS valid_from,
       next_change AS valid_to, next_change IS NULL AS is_current
FROM linked
