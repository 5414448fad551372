SELECT user_id, max(order_date) AS last_order_date, count(*) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_spend,
       1 + 5 * (rank() OVER (ORDER BY max(order_date)) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY coalesce(sum(amount), 0)) - 1) // count(*) OVER ()
           AS monetary_score
FROM shop_orders
WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY user_id
