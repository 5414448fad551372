WITH journeys AS (
    SELECT *, count(*) FILTER (event_type = 'purchase') OVER (
        PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC
    ) AS journey
    FROM (SELECT DISTINCT * FROM shop_events)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL
),
paths AS (
    SELECT user_id, event_type, string_agg(event_type, '>') OVER (
        PARTITION BY user_id, journey ORDER BY event_ts, event_id ROWS 4 PRECEDING
    ) AS path
    FROM journeys
)
SELECT path, count(*) AS purchases, count(DISTINCT user_id) AS users,
       rank() OVER (ORDER BY count(*) DESC) AS path_rank
FROM paths
WHERE event_type = 'purchase'
GROUP BY path
QUALIFY path_rank <= 50
