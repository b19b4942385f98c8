-- Counts of one ingest batch over every received payload.
SELECT 'batch-0001' AS batch_id, count(*) AS payloads, count(*) FILTER (WHERE parse_ok) AS parsed,
       count(*) FILTER (WHERE is_valid) AS valid, count(*) FILTER (WHERE NOT is_valid) AS quarantined
FROM payload_events
