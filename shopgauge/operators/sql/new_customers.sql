WITH sales AS (
    SELECT *, order_date = min(order_date) OVER (PARTITION BY user_id) AS is_new
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_date, count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
       count(DISTINCT user_id) FILTER (NOT is_new) AS returning_buyers
FROM sales
GROUP BY ALL
