WITH states AS (
    SELECT order_id, NULL::TIMESTAMP AS valid_from,
           struct_pack(user_id, order_date, amount, status) AS state
    FROM shop_orders
    UNION ALL
    SELECT order_id, changed_ts,
           if(change_type = 'delete', NULL, struct_pack(user_id, order_date, amount, status))
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_ts ORDER BY change_id DESC) = 1
),
turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, count(state) OVER timeline AS version, state.user_id, state.order_date,
       state.amount::DOUBLE AS amount, state.status, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
