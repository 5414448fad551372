SELECT order_id, user_id, order_date, amount::DOUBLE AS amount,
       (sum(amount) OVER orders_so_far)::DOUBLE AS spend_to_date
FROM shop_orders
WINDOW orders_so_far AS (PARTITION BY user_id ORDER BY order_date NULLS FIRST, order_id)
