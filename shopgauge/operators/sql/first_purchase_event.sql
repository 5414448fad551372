SELECT DISTINCT ON (user_id) user_id, event_id, event_date, traffic_source
FROM shop_events
WHERE event_type = 'purchase'
ORDER BY event_date NULLS FIRST, event_id
