-- The quarantine: invalid events with their errors.
SELECT event_id, event_type, "timestamp", session_id, user_id, page_url, device_type, country, ip_address,
       product_id, category, price, quantity, created_at, errors
FROM validate_events WHERE NOT is_valid
