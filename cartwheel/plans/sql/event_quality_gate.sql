-- Pass rates of the raw-event and hourly-metrics suites.
SELECT 'raw_events_suite' AS suite, count(*) AS checks_total, count(*) FILTER (WHERE passed) AS checks_passed,
       count(*) FILTER (WHERE NOT passed) AS checks_failed, count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM raw_events_suite
UNION ALL SELECT 'hourly_metrics_suite', count(*), count(*) FILTER (WHERE passed), count(*) FILTER (WHERE NOT passed),
       count(*) FILTER (WHERE passed) / count(*) FROM hourly_metrics_suite
