WITH sales AS (FROM shop_orders WHERE status = 'completed'),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM sales
),
daily AS (
    SELECT order_date, coalesce(sum(amount), 0) AS total
    FROM calendar LEFT JOIN sales USING (order_date)
    GROUP BY ALL
)
SELECT order_date, total::DOUBLE AS gmv,
       (avg(total) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DOUBLE AS gmv_moving_avg
FROM daily
