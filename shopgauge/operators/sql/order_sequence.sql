SELECT order_id, user_id, order_date, amount::DOUBLE AS amount,
       row_number() OVER history AS order_sequence
FROM shop_orders
WINDOW history AS (PARTITION BY user_id ORDER BY order_date NULLS FIRST, order_id)
