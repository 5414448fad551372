WITH believed AS (
    SELECT DISTINCT * FROM shop_events
    WHERE user_id IS NOT NULL
      AND event_ts BETWEEN received_ts - INTERVAL 72 HOURS AND received_ts + INTERVAL 1 HOUR
)
SELECT event_id, user_id, event_ts AS carted_at, traffic_source
FROM believed cart
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    FROM believed later
    WHERE later.user_id = cart.user_id AND later.event_type = 'purchase'
      AND later.event_ts > cart.event_ts AND later.event_ts <= cart.event_ts + INTERVAL 24 HOURS
)
