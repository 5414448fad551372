SELECT order_id, user_id, order_date, amount::DOUBLE AS amount,
       (sum(amount) OVER days_so_far)::DOUBLE AS spend_to_date
FROM shop_orders
WINDOW days_so_far AS (
    PARTITION BY user_id ORDER BY order_date NULLS FIRST RANGE UNBOUNDED PRECEDING
)
