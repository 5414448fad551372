WITH members AS (
    SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week, device) AS cohort_size
    FROM shop_users
)
SELECT cohort_week, device, (event_date - cohort_week) // 7 AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM members JOIN shop_events USING (user_id)
WHERE event_date >= signup_date
GROUP BY cohort_week, device, week_offset, cohort_size
