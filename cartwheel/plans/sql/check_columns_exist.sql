-- The expected raw_events columns are in its schema.
SELECT 'raw_events.' || c || '.exists' AS check_name,
       c IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'raw_events') AS present,
       'error' AS severity,
       c IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'raw_events') AS passed
FROM (VALUES ('event_id'), ('timestamp'), ('event_type'), ('session_id'), ('user_id'), ('price'), ('quantity'), ('country')) t(c)
