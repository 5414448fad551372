SELECT user_id, event_id, event_type, event_date,
       lag(event_date) OVER history AS last_event_date, event_date - last_event_date AS time_gap
FROM shop_events
WINDOW history AS (PARTITION BY user_id ORDER BY event_date NULLS FIRST, event_id)
