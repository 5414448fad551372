SELECT event_date, dau, coalesce(sum(amount), 0)::DOUBLE AS daily_gmv,
       if(dau > 0, daily_gmv / dau, NULL) AS arpu
FROM (SELECT event_date, count(DISTINCT user_id) AS dau FROM shop_events GROUP BY ALL)
LEFT JOIN shop_orders ON order_date = event_date AND status = 'completed'
GROUP BY event_date, dau
