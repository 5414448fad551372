WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new FROM visits
),
last_week AS (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM visits)
SELECT week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (is_new IS NULL) AS churned_users
FROM this_week FULL JOIN last_week USING (user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM visits)
GROUP BY ALL
