WITH RECURSIVE reached (step, event_type, user_id, started_at, reached_at, waited) AS (
    SELECT 1::BIGINT, event_type, user_id, min(event_ts), min(event_ts), NULL::DOUBLE
    FROM shop_events
    WHERE event_type = 'view_product' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY event_type, user_id
    UNION ALL
    SELECT step + 1, later.event_type, user_id, started_at, min(event_ts),
           min(epoch_us(event_ts) - epoch_us(reached_at)) / 1e6
    FROM reached JOIN shop_events later USING (user_id)
    WHERE later.event_type = ['add_to_cart', 'checkout', 'purchase'][step]
      AND event_ts > reached_at AND event_ts <= started_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT step, event_type, count(*) AS users,
       quantile_disc(waited, 0.5) AS p50_seconds, quantile_disc(waited, 0.9) AS p90_seconds
FROM reached
WHERE step > 1
GROUP BY ALL
