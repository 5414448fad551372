WITH buyers AS (
    SELECT user_id, sum(amount) AS spend,
           DATE '2024-08-01' - max(order_date) FILTER (order_date <= DATE '2024-08-01') AS earlier,
           DATE '2024-08-31' - max(order_date) AS later
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date <= DATE '2024-08-31'
    GROUP BY user_id
),
moves AS (
    SELECT CASE WHEN earlier IS NULL THEN 'not_yet_buying' WHEN earlier <= 30 THEN 'active'
                WHEN earlier <= 90 THEN 'at_risk' ELSE 'churned' END AS earlier_segment,
           CASE WHEN later <= 30 THEN 'active' WHEN later <= 90 THEN 'at_risk' ELSE 'churned' END
               AS segment,
           count(*) AS buyers, coalesce(sum(spend), 0)::DOUBLE AS total_spend
    FROM buyers
    GROUP BY ALL
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY earlier_segment) AS share
FROM moves
