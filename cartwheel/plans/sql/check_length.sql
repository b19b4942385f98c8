-- raw_events.country has exactly two characters.
SELECT 'raw_events.country.length' AS check_name, count(country) AS rows_checked,
       count(*) FILTER (WHERE length(country) <> 2) AS rows_failed, 'error' AS severity,
       count(*) FILTER (WHERE length(country) <> 2) = 0 AS passed
FROM raw_events
