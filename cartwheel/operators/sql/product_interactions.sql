-- Per product of valid events: views, cart adds, purchases and distinct users.
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS unique_users
FROM valid_events
WHERE product_id IS NOT NULL
GROUP BY product_id
