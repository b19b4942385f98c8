-- The event store after ingesting every payload: valid parsed events with their sequence number.
SELECT ingest_seq, event_id, event_type, "timestamp", session_id, user_id, page_url, device_type, country, ip_address,
       product_id, category, price, quantity, created_at
FROM payload_events WHERE is_valid
