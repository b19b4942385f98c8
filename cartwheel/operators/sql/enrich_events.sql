-- Valid events with UTC time parts, device category and price tier.
SELECT *, date_trunc('hour', "timestamp") AS hour, CAST("timestamp" AS DATE) AS event_date,
       isodow("timestamp") - 1 AS day_of_week, hour("timestamp") AS hour_of_day,
       isodow("timestamp") IN (6, 7) AS is_weekend,
       CASE WHEN device_type IS NULL THEN NULL
            WHEN lower(trim(device_type, ' ')) IN ('mobile', 'tablet') THEN 'mobile'
            WHEN lower(trim(device_type, ' ')) = 'desktop' THEN 'desktop' ELSE 'other' END AS device_category,
       CASE WHEN price IS NULL THEN NULL WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'mid-range'
            WHEN price < 1000 THEN 'premium' ELSE 'luxury' END AS price_tier
FROM valid_events
