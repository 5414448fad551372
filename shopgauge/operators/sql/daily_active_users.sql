SELECT event_date, count(user_id) AS dau
FROM (SELECT DISTINCT event_date, user_id FROM shop_events)
GROUP BY ALL
