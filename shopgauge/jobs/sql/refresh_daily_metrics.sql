WITH activity AS (
    SELECT event_date, count(DISTINCT user_id) AS dau,
           count(DISTINCT user_id) FILTER (event_type = 'view_product') AS view_users,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users,
           CASE WHEN max(received_ts) < TIMESTAMP '2024-09-16' THEN 'kept'
                WHEN min(received_ts) < TIMESTAMP '2024-09-16' THEN 'updated'
                ELSE 'inserted' END AS refresh_action
    FROM shop_events
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, dau, view_users, purchase_users,
       purchase_users / nullif(view_users, 0) AS purchase_conversion_rate,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS gmv,
       gmv / nullif(order_count, 0) AS aov, gmv / nullif(dau, 0) AS arpu, refresh_action
FROM activity LEFT JOIN shop_orders ON order_date = event_date AND status = 'completed'
GROUP BY event_date, dau, view_users, purchase_users, refresh_action
