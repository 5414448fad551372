WITH activity AS (
    SELECT user_id, count(DISTINCT event_id) AS event_count,
           count(DISTINCT event_date) AS active_days, max(event_date) AS last_active_date
    FROM shop_users LEFT JOIN shop_events USING (user_id)
    GROUP BY ALL
),
purchases AS (
    SELECT user_id, count(order_id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS total_spend,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM shop_users LEFT JOIN (FROM shop_orders WHERE status = 'completed') USING (user_id)
    GROUP BY ALL
)
FROM shop_users JOIN activity USING (user_id) JOIN purchases USING (user_id)
