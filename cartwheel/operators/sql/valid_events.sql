-- Raw events that break no ingest rule.
SELECT event_id, event_type, "timestamp", session_id, user_id, page_url, device_type, country, ip_address,
       product_id, category, price, quantity, created_at
FROM raw_events
WHERE event_id IS NOT NULL
  AND regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  AND "timestamp" IS NOT NULL
  AND "timestamp" <= created_at + INTERVAL 1 HOUR
  AND session_id IS NOT NULL
  AND event_type IN ('page_view', 'click', 'search', 'add_to_cart', 'purchase', 'login', 'logout')
  AND (price IS NULL OR price >= 0)
  AND NOT (event_type = 'purchase' AND product_id IS NULL)
  AND (country IS NULL OR regexp_full_match(country, '[A-Za-z]{2}'))
  AND (ip_address IS NULL
       OR regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
       OR (regexp_full_match(ip_address, '[0-9a-fA-F:.]+') AND ip_address LIKE '%:%'
           AND length(ip_address) - length(replace(ip_address, ':', '')) BETWEEN 2 AND 7
           AND length(ip_address) - length(replace(ip_address, '::', '')) <= 2
           AND NOT regexp_matches(ip_address, '[0-9a-fA-F]{5}|:::')
           AND (ip_address LIKE '%::%' OR length(ip_address) - length(replace(ip_address, ':', '')) = 7)))
