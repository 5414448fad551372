SELECT event_date, traffic_source, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'view_product') AS view_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users,
       if(view_users > 0, purchase_users / view_users, NULL) AS purchase_conversion_rate
FROM shop_events
WHERE event_date IS NOT NULL
GROUP BY event_date, traffic_source
