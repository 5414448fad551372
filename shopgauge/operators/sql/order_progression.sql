WITH buyer_days AS (
    SELECT user_id, order_date, coalesce(sum(amount), 0) AS spend
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT spend, row_number() OVER history AS order_day,
           order_date - lag(order_date) OVER history AS gap_days
    FROM buyer_days
    WINDOW history AS (PARTITION BY user_id ORDER BY order_date)
)
SELECT order_day, count(*) AS buyers, avg(gap_days) AS mean_gap_days,
       avg(spend)::DOUBLE AS spend_per_buyer,
       lead(count(*), 1, 0) OVER (ORDER BY order_day) / count(*) AS continuation_rate
FROM numbered
GROUP BY order_day
