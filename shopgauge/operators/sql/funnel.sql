WITH RECURSIVE steps (step, event_type) AS (
    VALUES (1, 'view_product'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')
),
reached (step, user_id, started_at, reached_at) AS (
    SELECT 1, user_id, min(event_ts), min(event_ts)
    FROM shop_events
    WHERE event_type = 'view_product' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT steps.step, user_id, started_at, min(event_ts)
    FROM reached JOIN shop_events USING (user_id) JOIN steps USING (event_type)
    WHERE steps.step = reached.step + 1
      AND event_ts > reached_at AND event_ts <= started_at + INTERVAL 72 HOURS
    GROUP BY ALL
),
counted AS (
    SELECT step, event_type, count(user_id) AS users
    FROM steps LEFT JOIN reached USING (step)
    GROUP BY ALL
)
SELECT step::BIGINT AS step, event_type, users,
       users / nullif(lag(users) OVER (ORDER BY step), 0) AS rate_from_previous,
       users / nullif(first_value(users) OVER (ORDER BY step), 0) AS rate_from_start
FROM counted
