-- Calendar trends over zero-filled daily revenue.
WITH spine AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM (SELECT min(date_day) AS lo, max(date_day) AS hi FROM daily_revenue) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
), filled AS (
  SELECT s.date_day, coalesce(r.total_revenue, 0) AS total_revenue
  FROM spine s LEFT JOIN daily_revenue r USING (date_day)
)
SELECT
  date_day, total_revenue,
  avg(total_revenue) OVER (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_ma,
  avg(total_revenue) OVER (ORDER BY date_day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS revenue_30day_ma,
  lag(total_revenue, 30) OVER (ORDER BY date_day) AS revenue_30days_ago,
  lag(total_revenue, 365) OVER (ORDER BY date_day) AS revenue_1year_ago,
  CASE WHEN lag(total_revenue, 30) OVER (ORDER BY date_day) > 0 THEN
    (total_revenue - lag(total_revenue, 30) OVER (ORDER BY date_day)) / lag(total_revenue, 30) OVER (ORDER BY date_day) * 100 END
    AS mom_growth_rate,
  CASE WHEN lag(total_revenue, 365) OVER (ORDER BY date_day) > 0 THEN
    (total_revenue - lag(total_revenue, 365) OVER (ORDER BY date_day)) / lag(total_revenue, 365) OVER (ORDER BY date_day) * 100 END
    AS yoy_growth_rate
FROM filled
