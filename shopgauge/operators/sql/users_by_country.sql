SELECT country, count(user_id) AS user_count FROM shop_users GROUP BY ALL
