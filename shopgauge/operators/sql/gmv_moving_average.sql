SELECT order_date, sum(amount)::DOUBLE AS gmv,
       (avg(sum(amount)) OVER last_seven)::DOUBLE AS gmv_7day_moving_avg
FROM shop_orders
WHERE status = 'completed'
GROUP BY order_date
WINDOW last_seven AS (ORDER BY order_date NULLS FIRST ROWS 6 PRECEDING)
