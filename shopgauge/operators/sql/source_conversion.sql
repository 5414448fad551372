SELECT traffic_source,
       count(DISTINCT user_id) FILTER (event_type = 'view') AS view_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users,
       if(view_users > 0, purchase_users / view_users, NULL) AS purchase_conversion_rate
FROM shop_events
GROUP BY ALL
