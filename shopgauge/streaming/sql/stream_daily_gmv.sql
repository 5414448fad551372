WITH states AS (
    SELECT DISTINCT ON (order_id) *
    FROM (FROM order_changes UNION ALL BY NAME FROM shop_orders)
    ORDER BY changed_ts DESC NULLS LAST, change_id DESC
)
SELECT order_date, count(*) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS gmv,
       gmv / order_count AS aov
FROM states
WHERE change_type IS DISTINCT FROM 'delete' AND status = 'completed' AND order_date IS NOT NULL
GROUP BY order_date
