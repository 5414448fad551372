SELECT user_id, spend::DOUBLE AS total_amount
FROM (SELECT user_id, sum(amount) AS spend FROM shop_orders GROUP BY ALL)
WHERE spend > 100
