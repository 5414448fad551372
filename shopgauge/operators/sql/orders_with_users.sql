SELECT user_id, signup_date, country, device, order_id, order_date, amount::DOUBLE AS amount, status
FROM shop_orders JOIN shop_users USING (user_id)
