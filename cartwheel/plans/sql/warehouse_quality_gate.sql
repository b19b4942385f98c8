-- Pass rates of the staging, intermediate and mart suites.
SELECT 'staging_suite' AS suite, count(*) AS checks_total, count(*) FILTER (WHERE passed) AS checks_passed,
       count(*) FILTER (WHERE NOT passed) AS checks_failed, count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM staging_suite
UNION ALL SELECT 'intermediate_suite', count(*), count(*) FILTER (WHERE passed), count(*) FILTER (WHERE NOT passed),
       count(*) FILTER (WHERE passed) / count(*) FROM intermediate_suite
UNION ALL SELECT 'marts_suite', count(*), count(*) FILTER (WHERE passed), count(*) FILTER (WHERE NOT passed),
       count(*) FILTER (WHERE passed) / count(*) FROM marts_suite
