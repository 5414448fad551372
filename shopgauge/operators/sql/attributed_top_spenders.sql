WITH acquired AS (
    SELECT DISTINCT ON (user_id) user_id, traffic_source
    FROM shop_events
    WHERE event_ts IS NOT NULL
    ORDER BY event_ts, event_id
)
SELECT traffic_source, user_id, sum(amount)::DOUBLE AS total_amount,
       dense_rank() OVER richest_first AS spending_rank
FROM shop_orders LEFT JOIN acquired USING (user_id)
WHERE status = 'completed' AND user_id IS NOT NULL
GROUP BY traffic_source, user_id
WINDOW richest_first AS (PARTITION BY traffic_source ORDER BY sum(amount) DESC NULLS LAST)
QUALIFY spending_rank <= 3
