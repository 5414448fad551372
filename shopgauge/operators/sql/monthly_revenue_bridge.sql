WITH this_month AS (
    SELECT user_id, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(amount), 0) AS spend,
           month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id, month_start
),
last_month AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spend AS earlier
    FROM this_month
),
parts AS (
    SELECT month_start, sum(spend) AS gmv, sum(spend) FILTER (is_first) AS new_gmv,
           sum(spend) FILTER (earlier IS NULL AND NOT is_first) AS resurrected_gmv,
           sum(spend - earlier) FILTER (spend > earlier) AS expansion_gmv,
           sum(spend - earlier) FILTER (spend < earlier) AS contraction_gmv,
           sum(-earlier) FILTER (spend IS NULL) AS churned_gmv
    FROM this_month FULL JOIN last_month USING (user_id, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM this_month)
    GROUP BY ALL
)
SELECT month_start, coalesce(COLUMNS('gmv'), 0)::DOUBLE AS '\0' FROM parts
