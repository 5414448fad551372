SELECT user_id, max(order_date) AS last_order_date,
       DATE '2024-08-31' - last_order_date AS recency_days,
       CASE WHEN recency_days <= 30 THEN 'active'
            WHEN recency_days <= 90 THEN 'at_risk'
            ELSE 'churned' END AS segment
FROM shop_orders
WHERE status = 'completed' AND user_id IS NOT NULL AND order_date <= DATE '2024-08-31'
GROUP BY user_id
