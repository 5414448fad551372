WITH histories AS (
    SELECT list_sort(list(DISTINCT order_date)) AS dates, max(max(order_date)) OVER () AS last_day
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id
)
SELECT date_trunc('month', dates[1])::DATE AS cohort_month, within_days, count(*) AS buyers,
       count(*) FILTER (dates[2] - dates[1] <= within_days) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate
FROM (SELECT *, unnest([30, 60, 90])::BIGINT AS within_days FROM histories)
WHERE last_day - dates[1] >= within_days
GROUP BY cohort_month, within_days
