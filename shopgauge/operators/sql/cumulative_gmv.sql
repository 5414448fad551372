SELECT order_date, count(*) AS completed_order_count, sum(amount)::DOUBLE AS daily_gmv,
       (sum(count(*)) OVER days_so_far)::BIGINT AS cumulative_order_count,
       (sum(sum(amount)) OVER days_so_far)::DOUBLE AS cumulative_gmv
FROM shop_orders
WHERE status = 'completed'
GROUP BY order_date
WINDOW days_so_far AS (ORDER BY order_date NULLS FIRST)
