SELECT device, count(*) AS completed_order_count, sum(amount)::DOUBLE AS total_gmv,
       total_gmv / completed_order_count AS aov
FROM shop_orders LEFT JOIN shop_users USING (user_id)
WHERE status = 'completed'
GROUP BY device
