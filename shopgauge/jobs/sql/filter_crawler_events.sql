WITH events AS (SELECT DISTINCT * FROM shop_events),
bursts AS (
    SELECT visitor_id, event_ts AS began
    FROM events
    WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY count(*) OVER (
        PARTITION BY visitor_id ORDER BY event_ts
        RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECONDS FOLLOWING
    ) >= 20
),
judged AS (
    SELECT *, EXISTS (
        FROM bursts
        WHERE bursts.visitor_id = events.visitor_id
          AND event_ts BETWEEN began AND began + INTERVAL 60 SECONDS
    ) AS crawled
    FROM events
)
SELECT event_date, count(*) AS event_count, count(*) FILTER (crawled) AS crawler_events,
       count(DISTINCT visitor_id) FILTER (crawled) AS crawler_visitors,
       count(DISTINCT user_id) AS dau, count(DISTINCT user_id) FILTER (NOT crawled) AS clean_dau
FROM judged
GROUP BY event_date
