-- Days where the incrementally loaded daily revenue misses back-dated orders.
WITH f AS (SELECT date_day, total_revenue AS fr, total_orders AS fo FROM daily_revenue),
l AS (SELECT date_day, total_revenue AS lr, total_orders AS lo FROM daily_revenue_incremental),
j AS (
  SELECT coalesce(f.date_day, l.date_day) AS date_day, coalesce(fr, 0) AS full_revenue, coalesce(lr, 0) AS loaded_revenue,
         coalesce(fr, 0) - coalesce(lr, 0) AS missing_revenue, coalesce(fo, 0) - coalesce(lo, 0) AS missing_orders
  FROM f FULL JOIN l ON f.date_day = l.date_day
)
SELECT * FROM j WHERE missing_revenue <> 0 OR missing_orders <> 0
