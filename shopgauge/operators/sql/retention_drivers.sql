WITH dated AS (
    SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
starts AS (
    SELECT user_id, min(event_date) AS first_day
    FROM dated
    WHERE event_type = 'signup'
    GROUP BY user_id
    HAVING first_day + 27 <= (SELECT max(event_date) FROM dated)
),
aged AS (SELECT *, event_date - first_day AS age FROM dated JOIN starts USING (user_id)),
cohort AS (SELECT user_id, bool_or(age BETWEEN 14 AND 27)::INT AS stayed FROM aged GROUP BY 1),
habits AS (
    SELECT user_id, event_type, count(*) AS events
    FROM aged
    WHERE age BETWEEN 0 AND 6 AND event_type IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT event_type, min_events, stayed, coalesce(events, 0) >= min_events AS reached
    FROM (SELECT DISTINCT event_type, events AS min_events FROM habits)
    CROSS JOIN cohort
    LEFT JOIN habits USING (user_id, event_type)
)
SELECT event_type, min_events, count(*) FILTER (reached) AS users,
       avg(stayed) FILTER (reached) AS retention_rate,
       avg(stayed) FILTER (NOT reached) AS other_retention_rate,
       nullif(corr(reached::INT, stayed), 'NaN') AS correlation
FROM compared
GROUP BY ALL
