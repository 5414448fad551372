SELECT user_id, event_id, event_type, lead(event_type) OVER timeline AS next_event_type,
       lead(event_ts::DATE) OVER timeline - event_ts::DATE AS days_to_next
FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
