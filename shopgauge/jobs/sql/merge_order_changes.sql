WITH deciding AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY changed_ts DESC, change_id DESC
)
SELECT order_id, user_id, order_date, amount::DOUBLE AS amount, status, change_id AS last_change_id
FROM deciding
WHERE change_type <> 'delete'
UNION ALL
SELECT order_id, user_id, order_date, amount::DOUBLE, status, NULL
FROM shop_orders ANTI JOIN deciding USING (order_id)
