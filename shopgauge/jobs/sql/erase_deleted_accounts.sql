WITH facts AS (
    SELECT 'shop_events' AS table_name, event_date AS day, user_id, visitor_id FROM shop_events
    UNION ALL
    SELECT 'ab_exposures', exposed_ts::DATE, user_id, NULL FROM ab_exposures
    UNION ALL
    SELECT 'shop_orders', order_date, user_id, NULL FROM shop_orders
),
owned AS (
    SELECT facts.*, facts.user_id IS NOT NULL AND shop_users.user_id IS NULL AS deleted
    FROM facts LEFT JOIN shop_users ON facts.user_id = shop_users.user_id
),
browsers AS (
    SELECT visitor_id, bool_and(deleted) AS abandoned FROM owned WHERE user_id IS NOT NULL GROUP BY 1
),
judged AS (
    SELECT *, table_name = 'shop_orders' AND deleted AS anonymized,
           NOT anonymized AND (deleted OR user_id IS NULL AND abandoned IS TRUE) AS removed
    FROM owned LEFT JOIN browsers USING (visitor_id)
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (removed) AS removed_rows, count(*) FILTER (anonymized) AS anonymized_rows,
       count(*) FILTER (NOT removed) AS remaining_rows,
       count(DISTINCT user_id) FILTER (NOT deleted) AS remaining_users
FROM judged
GROUP BY ALL
