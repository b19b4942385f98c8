-- Duration, throughput and cost per run of the run log (identical rows once).
WITH r AS (SELECT DISTINCT * FROM model_runs),
per AS (
  SELECT run_id, count(DISTINCT model_name) AS models,
         count(DISTINCT model_name) FILTER (WHERE lower(status) = 'error') AS failed_models,
         min(run_started_at) AS s, max(run_completed_at) AS e, coalesce(sum(rows_affected), 0) AS rows_affected
  FROM r GROUP BY run_id
)
SELECT run_id, models, failed_models, s AS run_started_at, e AS run_completed_at,
       (epoch_us(e) - epoch_us(s)) / 1e6 AS duration_seconds,
       round((epoch_us(e) - epoch_us(s)) / 1e6 / 60, 2) AS duration_minutes,
       rows_affected,
       CASE WHEN (epoch_us(e) - epoch_us(s)) > 0 THEN rows_affected / ((epoch_us(e) - epoch_us(s)) / 1e6) END AS rows_per_second,
       (epoch_us(e) - epoch_us(s)) / 1e6 / 3600 * 2.5 + 0.5 AS cost
FROM per
