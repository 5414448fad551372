WITH dated AS (FROM shop_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
members AS (
    SELECT user_id, min(event_date) AS cohort_date, unnest([1, 7, 14]) AS later
    FROM dated
    WHERE event_type = 'signup'
    GROUP BY user_id
)
SELECT cohort_date, later::BIGINT AS day_offset, count(DISTINCT members.user_id) AS cohort_size,
       count(DISTINCT dated.user_id) AS retained_users,
       retained_users / cohort_size AS retention_rate
FROM members LEFT JOIN dated ON dated.user_id = members.user_id AND event_date = cohort_date + later
WHERE cohort_date + later <= (SELECT max(event_date) FROM dated)
GROUP BY cohort_date, later
