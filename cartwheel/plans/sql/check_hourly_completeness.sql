-- Share of hours present between the first and last hour of the all-hours metrics.
SELECT 'hourly_metrics.completeness' AS check_name, count(*) AS rows_checked,
       coalesce(CAST((epoch_us(max(hour)) - epoch_us(min(hour))) / 3600000000 AS BIGINT) + 1, 0) AS expected_hours,
       coalesce(CAST((epoch_us(max(hour)) - epoch_us(min(hour))) / 3600000000 AS BIGINT) + 1, 0) - count(*) AS missing_hours,
       count(*) / (CAST((epoch_us(max(hour)) - epoch_us(min(hour))) / 3600000000 AS BIGINT) + 1) AS completeness,
       'warning' AS severity,
       coalesce(count(*) / (CAST((epoch_us(max(hour)) - epoch_us(min(hour))) / 3600000000 AS BIGINT) + 1) > 0.9, true) AS passed
FROM incremental_event_processor
