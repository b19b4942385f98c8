-- Every raw event with its broken rules as errors and warnings.
SELECT *, len(errors) = 0 AS is_valid
FROM (
  SELECT event_id, event_type, "timestamp", session_id, user_id, page_url, device_type, country, ip_address,
         product_id, category, price, quantity, created_at,
         list_filter([
           CASE WHEN event_id IS NULL THEN 'event_id is required' END,
           CASE WHEN event_id IS NOT NULL AND NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN 'event_id is not a valid UUID' END,
           CASE WHEN "timestamp" IS NULL THEN 'timestamp is required' END,
           CASE WHEN "timestamp" > created_at + INTERVAL 1 HOUR THEN 'timestamp is in the future' END,
           CASE WHEN session_id IS NULL THEN 'session_id is required' END,
           CASE WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'search', 'add_to_cart', 'purchase', 'login', 'logout')
                THEN 'invalid event_type' END,
           CASE WHEN price < 0 THEN 'price must not be negative' END,
           CASE WHEN event_type = 'purchase' AND product_id IS NULL THEN 'product_id is required for purchase' END,
           CASE WHEN country IS NOT NULL AND NOT regexp_full_match(country, '[A-Za-z]{2}') THEN 'invalid country' END,
           CASE WHEN ip_address IS NOT NULL
                 AND NOT regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
                 AND NOT (regexp_full_match(ip_address, '[0-9a-fA-F:.]+') AND ip_address LIKE '%:%'
                          AND length(ip_address) - length(replace(ip_address, ':', '')) BETWEEN 2 AND 7
                          AND length(ip_address) - length(replace(ip_address, '::', '')) <= 2
                          AND NOT regexp_matches(ip_address, '[0-9a-fA-F]{5}|:::')
                          AND (ip_address LIKE '%::%' OR length(ip_address) - length(replace(ip_address, ':', '')) = 7))
                THEN 'invalid ip_address' END
         ], lambda m: m IS NOT NULL) AS errors,
         list_filter([
           CASE WHEN user_id IS NULL THEN 'user_id is missing' END,
           CASE WHEN page_url IS NOT NULL AND NOT (starts_with(page_url, '/') OR starts_with(page_url, 'http://') OR starts_with(page_url, 'https://'))
                THEN 'page_url is malformed' END
         ], lambda m: m IS NOT NULL) AS warnings
  FROM raw_events
)
