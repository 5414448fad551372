WITH aged AS (
    SELECT *, unnest([0, 1, 3, 7]) AS days_later,
           (SELECT max(received_ts)::DATE FROM shop_events) - event_date AS age
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT event_date, days_later::BIGINT AS days_later, count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (received_ts::DATE <= event_date + days_later) AS known_users,
       age < 30 AS is_open, CASE WHEN age >= 30 THEN known_users / dau END AS completeness
FROM aged
WHERE days_later <= age
GROUP BY event_date, days_later, age
