SELECT order_date, count(*) AS order_count, sum(amount)::DOUBLE AS gmv
FROM shop_orders
WHERE status = 'completed'
GROUP BY ALL
