WITH starts AS (
    SELECT user_id, min(event_ts) AS started_at
    FROM shop_events
    WHERE event_type = 'signup' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, started_at,
       min(event_ts) FILTER (event_type = 'purchase' AND event_ts > started_at) AS converted_at,
       (epoch_us(converted_at) - epoch_us(started_at)) / 1e6 AS seconds_to_convert
FROM starts JOIN shop_events USING (user_id)
GROUP BY user_id, started_at
