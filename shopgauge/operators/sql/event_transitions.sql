WITH pairs AS (
    SELECT lag(event_type) OVER timeline AS previous_event_type, event_type
    FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
    QUALIFY row_number() OVER timeline > 1
)
SELECT previous_event_type, event_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_event_type) AS share
FROM pairs
GROUP BY previous_event_type, event_type
