WITH facts AS (
    SELECT user_id, date_trunc('month', event_date)::DATE AS month_start, event_id
    FROM shop_events
    UNION ALL BY NAME
    SELECT user_id, date_trunc('month', order_date)::DATE AS month_start, order_id, amount
    FROM shop_orders
    WHERE status = 'completed'
)
SELECT grouping(month_start, country, device) AS rollup_level, month_start, country, device,
       count(DISTINCT user_id) FILTER (event_id IS NOT NULL) AS active_users,
       count(DISTINCT user_id) FILTER (order_id IS NOT NULL) AS buyers,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS gmv,
       gmv / nullif(order_count, 0) AS aov, gmv / nullif(active_users, 0) AS arpu
FROM facts LEFT JOIN shop_users USING (user_id)
WHERE month_start IS NOT NULL
GROUP BY CUBE (month_start, country, device)
HAVING count(*) > 0
