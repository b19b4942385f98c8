-- Valid event counts per type plus an 'all' row.
SELECT event_type, count(*) AS event_count FROM valid_events GROUP BY event_type
UNION ALL
SELECT 'all', count(*) FROM valid_events
