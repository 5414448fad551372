WITH periods (period, first_day, last_day) AS (
    VALUES (0, DATE '2024-09-01', DATE '2024-09-30'), (1, DATE '2024-08-02', DATE '2024-08-31')
),
events AS (
    FROM periods JOIN shop_events ON event_date BETWEEN first_day AND last_day
    WHERE user_id IS NOT NULL
),
users AS (
    SELECT period, count(DISTINCT user_id) AS active,
           count(DISTINCT user_id) FILTER (event_type = 'view') AS viewing,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying
    FROM periods LEFT JOIN events USING (period)
    GROUP BY period
),
sales AS (
    SELECT period, count(order_id) AS orders, coalesce(sum(amount), 0)::DOUBLE AS gmv
    FROM periods
    LEFT JOIN shop_orders ON order_date BETWEEN first_day AND last_day AND status = 'completed'
    GROUP BY period
),
searched AS (
    SELECT period, user_id, min(event_ts) AS reached, reached + INTERVAL 72 HOURS AS deadline
    FROM events
    WHERE event_type = 'search' AND event_ts IS NOT NULL
    GROUP BY period, user_id
),
carted AS (
    SELECT period, user_id, deadline, min(event_ts) AS reached
    FROM searched JOIN events USING (period, user_id)
    WHERE event_type = 'add_to_cart' AND event_ts > searched.reached AND event_ts <= deadline
    GROUP BY ALL
),
purchased AS (
    SELECT DISTINCT period, user_id
    FROM carted JOIN events USING (period, user_id)
    WHERE event_type = 'purchase' AND event_ts > reached AND event_ts <= deadline
),
members AS (
    SELECT period, user_id, min(event_date) AS cohort_date, unnest([3, 10]) AS later
    FROM events
    WHERE event_type = 'signup'
    GROUP BY period, user_id
),
retained AS (
    SELECT members.period, later,
           count(DISTINCT events.user_id) / count(DISTINCT members.user_id) AS rate
    FROM members
    LEFT JOIN events ON events.period = members.period AND events.user_id = members.user_id
                    AND event_date = cohort_date + later
    WHERE cohort_date + later <= (SELECT max(event_date) FROM events WHERE period = members.period)
    GROUP BY ALL
),
measured AS (
    SELECT period, unnest([
        {metric: 'active_users', figure: active::DOUBLE},
        ('view_users', viewing),
        ('purchase_users', buying),
        ('order_count', orders),
        ('gmv', gmv),
        ('conversion', buying / nullif(viewing, 0)),
        ('aov', gmv / nullif(orders, 0)),
        ('arpu', gmv / nullif(active, 0)),
        ('funnel_1', (SELECT count(*) FROM searched WHERE period = users.period)),
        ('funnel_2', (SELECT count(*) FROM carted WHERE period = users.period)),
        ('funnel_3', (SELECT count(*) FROM purchased WHERE period = users.period)),
        ('retention_3', (SELECT rate FROM retained WHERE period = users.period AND later = 3)),
        ('retention_10', (SELECT rate FROM retained WHERE period = users.period AND later = 10))
    ], recursive := true)
    FROM users JOIN sales USING (period)
)
SELECT metric, max(figure) FILTER (period = 0) AS value,
       max(figure) FILTER (period = 1) AS previous_value
FROM measured
GROUP BY metric
