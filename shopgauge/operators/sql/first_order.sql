SELECT DISTINCT ON (user_id) * REPLACE (amount::DOUBLE AS amount)
FROM shop_orders
ORDER BY order_date NULLS FIRST, order_id
