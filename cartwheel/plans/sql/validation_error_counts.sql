-- Events carrying each validation message.
SELECT 'error' AS level, m AS message, count(*) AS events FROM (SELECT unnest(errors) AS m FROM validate_events) GROUP BY m
UNION ALL
SELECT 'warning', m, count(*) FROM (SELECT unnest(warnings) AS m FROM validate_events) GROUP BY m
