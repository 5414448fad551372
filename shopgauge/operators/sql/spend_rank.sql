SELECT country, user_id, sum(amount)::DOUBLE AS total_spend,
       rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC NULLS LAST) AS spend_rank
FROM shop_orders LEFT JOIN shop_users USING (user_id)
WHERE status = 'completed'
GROUP BY country, user_id
