WITH pauses AS (
    SELECT *, event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM pauses
),
visits AS (
    SELECT first(traffic_source ORDER BY event_ts, event_id) AS traffic_source, count(*) AS size,
           count(*) FILTER (event_type = 'purchase') > 0 AS bought,
           (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS length
    FROM numbered
    GROUP BY user_id, visit
)
SELECT traffic_source, count(*) AS sessions, avg((size = 1)::INTEGER) AS bounce_rate,
       avg(bought::INTEGER) AS purchase_rate, avg(size) AS events_per_session,
       median(length) AS median_seconds
FROM visits
GROUP BY ALL
