WITH RECURSIVE reached (step, user_id, entry_source, started_at, reached_at) AS (
    SELECT 1, user_id, first(traffic_source ORDER BY event_ts, event_id),
           min(event_ts), min(event_ts)
    FROM shop_events
    WHERE event_type = 'view_product' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT step + 1, user_id, entry_source, started_at, min(event_ts)
    FROM reached JOIN shop_events USING (user_id)
    WHERE event_type = ['add_to_cart', 'checkout', 'purchase'][step]
      AND event_ts > reached_at AND event_ts <= started_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT entry_source AS traffic_source, device,
       count(*) FILTER (step = 1) AS view_users, count(*) FILTER (step = 2) AS cart_users,
       count(*) FILTER (step = 3) AS checkout_users, count(*) FILTER (step = 4) AS purchase_users,
       purchase_users / view_users AS completion_rate
FROM reached LEFT JOIN shop_users USING (user_id)
GROUP BY entry_source, device
