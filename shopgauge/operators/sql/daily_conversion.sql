SELECT event_date,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users,
       count(DISTINCT user_id) FILTER (event_type = 'view_product') AS view_users,
       if(view_users > 0, purchase_users / view_users, NULL) AS purchase_conversion_rate
FROM shop_events
GROUP BY ALL
