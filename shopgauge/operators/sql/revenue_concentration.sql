WITH ranked AS (
    SELECT coalesce(sum(amount), 0) AS spend, row_number() OVER (ORDER BY spend DESC) AS place,
           count(*) OVER () AS everyone, sum(spend) OVER () AS everything
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id
)
SELECT top_percent, count(*) AS buyers, min(spend)::DOUBLE AS least_spend,
       sum(spend)::DOUBLE AS gmv, gmv / nullif(any_value(everything), 0) AS gmv_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50])::BIGINT AS top_percent FROM ranked)
WHERE place <= ceil(everyone * top_percent / 100)
GROUP BY top_percent
