-- Row-based 7/30-row means, values 30 and 365 rows back, and growth rates over daily revenue.
SELECT
  date_day, total_revenue, completed_orders, avg_order_value,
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
FROM daily_revenue
