WITH shares AS (
    SELECT traffic_source, coalesce(amount, 0)::DOUBLE AS worth,
           1 / count(*) OVER (PARTITION BY order_id) AS part
    FROM shop_orders sale
    LEFT JOIN (SELECT DISTINCT user_id, event_date, traffic_source FROM shop_events) touch
        ON touch.user_id = sale.user_id AND traffic_source IS NOT NULL
       AND event_date BETWEEN order_date - 30 AND order_date
    WHERE status = 'completed'
)
SELECT traffic_source, sum(part) AS attributed_orders, sum(part * worth) AS attributed_gmv
FROM shares
GROUP BY ALL
