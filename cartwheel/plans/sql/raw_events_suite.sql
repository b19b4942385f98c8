-- The raw-event expectation suite.
WITH ids AS (SELECT event_id, count(*) AS n FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id),
checks AS (
  SELECT 'raw_events.event_id.exists' AS check_name, 0 AS rows_checked, 0 AS rows_failed, 1.0 AS mostly, 0 AS ok
  UNION ALL SELECT 'raw_events.event_id.not_null', count(*), count(*) FILTER (WHERE event_id IS NULL), 1.0, 0 FROM raw_events
  UNION ALL SELECT 'raw_events.event_id.unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n > 1), 0), 1.0, 0 FROM ids
  UNION ALL SELECT 'raw_events.timestamp.exists', 0, 0, 1.0, 0
  UNION ALL SELECT 'raw_events.timestamp.not_null', count(*), count(*) FILTER (WHERE "timestamp" IS NULL), 1.0, 0 FROM raw_events
  UNION ALL SELECT 'raw_events.event_type.accepted_values', count(event_type),
    count(*) FILTER (WHERE event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase', 'search', 'login', 'logout')), 1.0, 0 FROM raw_events
  UNION ALL SELECT 'raw_events.price.between', count(price), count(*) FILTER (WHERE price < 0 OR price > 100000), 0.99, 0 FROM raw_events
  UNION ALL SELECT 'raw_events.quantity.between', count(quantity), count(*) FILTER (WHERE quantity < 1 OR quantity > 100), 0.99, 0 FROM raw_events
  UNION ALL SELECT 'raw_events.country.length', count(country), count(*) FILTER (WHERE length(country) <> 2), 1.0, 0 FROM raw_events
)
SELECT check_name, rows_checked, rows_failed, 'error' AS severity,
       CASE WHEN mostly >= 1.0 THEN rows_failed = 0
            ELSE coalesce((rows_checked - rows_failed) / nullif(rows_checked, 0), 1.0) >= mostly END AS passed
FROM checks
