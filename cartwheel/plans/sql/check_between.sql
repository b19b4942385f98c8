-- Event price from 0 to 100,000 for at least 99% of priced events.
SELECT 'raw_events.price.between' AS check_name, count(price) AS rows_checked,
       count(*) FILTER (WHERE price < 0 OR price > 100000) AS rows_failed,
       CASE WHEN count(price) = 0 THEN 1.0
            ELSE (count(price) - count(*) FILTER (WHERE price < 0 OR price > 100000)) / count(price) END AS pass_fraction,
       'error' AS severity,
       CASE WHEN count(price) = 0 THEN 1.0
            ELSE (count(price) - count(*) FILTER (WHERE price < 0 OR price > 100000)) / count(price) END >= 0.99 AS passed
FROM raw_events
