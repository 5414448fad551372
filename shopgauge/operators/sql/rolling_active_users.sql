WITH visits AS (
    SELECT DISTINCT user_id, event_date AS seen_on
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (seen_on = event_date) AS dau,
       count(DISTINCT user_id) FILTER (seen_on > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT seen_on AS event_date FROM visits)
JOIN visits ON seen_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date
