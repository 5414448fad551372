SELECT device, sum(amount)::DOUBLE / count(amount) AS average_amount
FROM shop_orders JOIN shop_users USING (user_id)
GROUP BY ALL
