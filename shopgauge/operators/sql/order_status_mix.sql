WITH statuses AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, device, status,
           count(*) AS order_count, coalesce(sum(amount), 0) AS total
    FROM shop_orders LEFT JOIN shop_users USING (user_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, device, status, order_count, total::DOUBLE AS amount,
       order_count / sum(order_count) OVER segment AS order_share,
       total::DOUBLE / nullif(sum(total) OVER segment, 0) AS amount_share
FROM statuses
WINDOW segment AS (PARTITION BY month_start, device)
