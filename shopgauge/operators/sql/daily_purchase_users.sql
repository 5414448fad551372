SELECT event_date, count(user_id) AS dpu
FROM (SELECT DISTINCT event_date, user_id FROM shop_events WHERE event_type = 'purchase')
GROUP BY ALL
