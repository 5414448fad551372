SELECT user_id, order_date - lag(order_date) OVER history AS gap_days
FROM shop_orders
WINDOW history AS (PARTITION BY user_id ORDER BY order_date NULLS FIRST)
