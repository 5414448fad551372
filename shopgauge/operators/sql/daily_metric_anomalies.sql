WITH activity AS (
    SELECT event_date AS day, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users
    FROM shop_events
    GROUP BY ALL
),
sales AS (
    SELECT order_date AS day, count(*) AS order_count, sum(amount) AS gmv
    FROM shop_orders
    WHERE status = 'completed'
    GROUP BY ALL
),
span AS (
    SELECT min(received_ts)::DATE AS first_day, max(received_ts)::DATE AS last_day FROM shop_events
),
-- Days more than eight weeks from any row are 0 like all around them, and can be left out.
calendar AS (
    SELECT DISTINCT day + unnest(range(-56, 57))::INTEGER AS day
    FROM (SELECT day FROM activity UNION SELECT day FROM sales)
),
readings AS (
    SELECT day, day <= last_day OR order_count IS NOT NULL AS judged,
           unnest(['active_users', 'purchase_users', 'order_count', 'gmv']) AS metric,
           coalesce(unnest([active_users, purchase_users, order_count, gmv]), 0)::DOUBLE AS value
    FROM calendar LEFT JOIN activity USING (day) LEFT JOIN sales USING (day), span
    WHERE day >= first_day
)
SELECT this.day, metric, this.value, median(prior.value) AS usual,
       this.value / nullif(usual, 0) AS times_usual
FROM readings this JOIN readings prior USING (metric)
WHERE this.judged AND this.day - prior.day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY this.day, metric, this.value
HAVING count(*) >= 4 AND coalesce(times_usual NOT BETWEEN 0.5 AND 2, this.value <> 0)
