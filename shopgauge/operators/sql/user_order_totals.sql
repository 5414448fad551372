SELECT user_id, count(order_id) AS order_count, sum(amount)::DOUBLE AS total_amount
FROM shop_orders
GROUP BY ALL
