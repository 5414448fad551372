SELECT traffic_source, user_id, sum(amount)::DOUBLE AS total_amount,
       dense_rank() OVER richest_first AS spending_rank
FROM shop_orders LEFT JOIN shop_events USING (user_id)
WHERE status = 'completed'
GROUP BY traffic_source, user_id
WINDOW richest_first AS (PARTITION BY traffic_source ORDER BY sum(amount) DESC NULLS LAST)
QUALIFY spending_rank <= 3
