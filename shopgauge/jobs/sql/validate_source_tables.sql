WITH counts AS (
    SELECT 'shop_users' AS table_name, count(*) AS total_rows,
           count(*) - count(signup_date) AS null_signup_date,
           count(*) - count(country) AS null_country,
           count(*) - count(device) AS null_device,
           count(*) - count(DISTINCT user_id) AS repeated_id
    FROM shop_users
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) AS total_rows,
           count(*) - count(fact.user_id) AS null_user_id,
           count(*) - count(order_date) AS null_order_date,
           count(*) - count(amount) AS null_amount,
           count(*) - count(status) AS null_status,
           count(*) - count(DISTINCT order_id) AS repeated_id,
           count(fact.user_id) - count(account.user_id) AS unknown_user,
           count(*) FILTER (order_date < signup_date) AS before_signup,
           count(*) FILTER (amount < 0) AS negative_amount
    FROM shop_orders fact LEFT JOIN shop_users account USING (user_id)
    UNION ALL BY NAME
    SELECT 'shop_events' AS table_name, count(*) AS total_rows,
           count(*) - count(fact.user_id) AS null_user_id,
           count(*) - count(event_date) AS null_event_date,
           count(*) - count(event_type) AS null_event_type,
           count(*) - count(traffic_source) AS null_traffic_source,
           count(*) - count(DISTINCT event_id) AS repeated_id,
           count(fact.user_id) - count(account.user_id) AS unknown_user,
           count(*) FILTER (event_date < signup_date) AS before_signup
    FROM shop_events fact LEFT JOIN shop_users account USING (user_id)
)
SELECT table_name, check_name, failing_rows, total_rows
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME check_name VALUE failing_rows
)
