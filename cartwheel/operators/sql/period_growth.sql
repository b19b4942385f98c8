-- Daily revenue with its value 7 rows back and the growth to it.
SELECT date_day, total_revenue,
  lag(total_revenue, 7) OVER (ORDER BY date_day) AS revenue_7rows_ago,
  CASE WHEN lag(total_revenue, 7) OVER (ORDER BY date_day) > 0 THEN
    (total_revenue - lag(total_revenue, 7) OVER (ORDER BY date_day)) / lag(total_revenue, 7) OVER (ORDER BY date_day) * 100 END
    AS growth_rate
FROM daily_revenue
