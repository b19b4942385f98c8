-- Current customers: latest change per customer, ties to the greatest attributes.
SELECT customer_id, first_name, last_name, email, country, customer_segment, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email DESC NULLS LAST,
           country DESC NULLS LAST, customer_segment DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM customer_updates WHERE updated_at IS NOT NULL
) WHERE rn = 1
