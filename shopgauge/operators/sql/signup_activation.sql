SELECT date_trunc('week', signup_date)::DATE AS cohort_week,
       count(DISTINCT account.user_id) AS cohort_size,
       count(DISTINCT early.user_id) FILTER (event_type = 'view_product') AS view_users,
       count(DISTINCT early.user_id) FILTER (event_type = 'add_to_cart') AS cart_users,
       count(DISTINCT early.user_id) FILTER (event_type = 'purchase') AS purchase_users,
       purchase_users / cohort_size AS activation_rate
FROM shop_users account
LEFT JOIN shop_events early
    ON early.user_id = account.user_id AND event_date BETWEEN signup_date AND signup_date + 6
WHERE signup_date >= (SELECT min(received_ts)::DATE FROM shop_events)
  AND signup_date + 6 <= (SELECT max(received_ts)::DATE FROM shop_events)
GROUP BY cohort_week
