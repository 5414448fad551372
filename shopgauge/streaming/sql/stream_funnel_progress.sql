WITH RECURSIVE reached (step, user_id, started_at, reached_at) AS (
    SELECT 1, user_id, min(event_ts), min(event_ts)
    FROM shop_events
    WHERE event_type = 'view_product' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT step + 1, user_id, started_at, min(event_ts)
    FROM reached JOIN shop_events USING (user_id)
    WHERE event_type = ['add_to_cart', 'checkout', 'purchase'][step]
      AND event_ts > reached_at AND event_ts <= started_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT user_id, count(*) AS steps_reached,
       max(reached_at) FILTER (step = 1) AS viewed_at,
       max(reached_at) FILTER (step = 2) AS carted_at,
       max(reached_at) FILTER (step = 3) AS checked_out_at,
       max(reached_at) FILTER (step = 4) AS purchased_at
FROM reached
GROUP BY ALL
