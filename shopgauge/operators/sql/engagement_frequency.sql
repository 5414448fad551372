WITH user_months AS (
    SELECT user_id, date_trunc('month', event_date)::DATE AS month_start,
           count(DISTINCT event_date) AS active_days, bool_or(event_type = 'purchase') AS purchased
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, active_days, count(*) AS users, count(*) FILTER (purchased) AS purchase_users,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS user_share
FROM user_months
GROUP BY month_start, active_days
