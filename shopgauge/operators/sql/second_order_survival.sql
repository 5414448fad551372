WITH buyers AS (
    SELECT list_sort(list(DISTINCT order_date)) AS dates, max(max(order_date)) OVER () AS last_day
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id
),
durations AS (
    SELECT coalesce(dates[2], last_day) - dates[1] AS duration_days,
           (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(dates[2]) AS repeat_buyers, count(*) - repeat_buyers AS censored
    FROM buyers
    GROUP BY duration_days
)
SELECT *, product(1 - repeat_buyers / at_risk) OVER (ORDER BY duration_days) AS survival
FROM durations
