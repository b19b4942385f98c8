-- Every non-NULL stg_orders.customer_id has a stg_customers row.
SELECT 'stg_orders.customer_id.relationships' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE p.cid IS NULL) AS rows_failed,
       count(DISTINCT o.customer_id) FILTER (WHERE p.cid IS NULL) AS orphan_keys, 'error' AS severity,
       count(*) FILTER (WHERE p.cid IS NULL) = 0 AS passed
FROM stg_orders o LEFT JOIN (SELECT DISTINCT customer_id AS cid FROM stg_customers) p ON o.customer_id = p.cid
WHERE o.customer_id IS NOT NULL
