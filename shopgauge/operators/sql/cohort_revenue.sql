WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM sales GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS month_offset,
           count(DISTINCT user_id) AS buyers, coalesce(sum(amount), 0) AS spend
    FROM sales
    GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, buyers, spend::DOUBLE AS gmv,
       (sum(spend) OVER so_far)::DOUBLE / cohort_size AS cumulative_gmv_per_user
FROM cells JOIN sizes USING (cohort_month)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
