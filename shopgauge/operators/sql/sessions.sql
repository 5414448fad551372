WITH pauses AS (
    SELECT *, event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM pauses
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count
FROM numbered
GROUP BY user_id, visit
