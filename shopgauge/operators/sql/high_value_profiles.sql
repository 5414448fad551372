SELECT user_id, signup_date, country, device,
       sum(amount)::DOUBLE AS total_amount, count(*) AS order_counts
FROM shop_orders LEFT JOIN shop_users USING (user_id)
WHERE status = 'completed'
GROUP BY ALL
HAVING sum(amount) > 200
