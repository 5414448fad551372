SELECT order_date, sum(amount)::DOUBLE / count(*) AS aov
FROM shop_orders
WHERE status = 'completed'
GROUP BY ALL
