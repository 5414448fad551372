SELECT avg(repeats::INTEGER) AS repeat_purchase_rate
FROM (
    SELECT count(user_id) >= 2 AS repeats
    FROM shop_orders
    WHERE status = 'completed'
    GROUP BY user_id
)
