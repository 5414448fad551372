SELECT user_id, country, device, count(*) AS order_count, sum(amount)::DOUBLE AS total_spend
FROM shop_orders LEFT JOIN shop_users USING (user_id)
WHERE status = 'completed'
GROUP BY ALL
HAVING sum(amount) >= 200
