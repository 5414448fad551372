SELECT user_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM shop_events
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY approx_rows * 1000 >= total_rows
