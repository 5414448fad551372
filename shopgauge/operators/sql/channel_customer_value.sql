WITH acquired AS (
    SELECT DISTINCT ON (user_id) user_id, traffic_source
    FROM shop_events
    WHERE event_ts IS NOT NULL
    ORDER BY event_ts, event_id
),
early AS (
    SELECT account.user_id, signup_date, count(order_id) AS sales, sum(amount) AS spend
    FROM shop_users account
    LEFT JOIN shop_orders sale
        ON sale.user_id = account.user_id AND status = 'completed'
       AND order_date BETWEEN signup_date AND signup_date + 89
    WHERE signup_date >= (SELECT min(order_date) FROM shop_orders)
      AND signup_date + 89 <= (SELECT max(order_date) FROM shop_orders)
    GROUP BY ALL
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, traffic_source, count(*) AS users,
       count(*) FILTER (sales >= 1) AS buyers, count(*) FILTER (sales >= 2) AS repeat_buyers,
       coalesce(sum(spend), 0)::DOUBLE AS gmv, gmv / users AS gmv_per_user
FROM early LEFT JOIN acquired USING (user_id)
GROUP BY signup_month, traffic_source
