WITH views AS (
    SELECT user_id, event_ts::DATE AS view_date, min(event_ts) AS viewed_at
    FROM shop_events
    WHERE event_type = 'view_product' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, (
        SELECT min(event_ts) FROM shop_events later
        WHERE later.user_id = views.user_id AND event_type = 'purchase' AND event_ts > viewed_at
    ) AS bought_at
    FROM views
)
SELECT view_date, count(*) AS view_users,
       count(*) FILTER (bought_at <= viewed_at + INTERVAL 168 HOURS) AS converted_7d_users,
       count(bought_at) AS converted_users, converted_users / view_users AS eventual_conversion_rate
FROM followed
GROUP BY view_date
