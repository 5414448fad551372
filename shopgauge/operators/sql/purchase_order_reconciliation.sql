WITH tracked AS (
    SELECT user_id, event_date AS activity_date, count(DISTINCT event_id) AS seen
    FROM shop_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
),
booked AS (
    SELECT user_id, order_date AS activity_date, count(*) AS sold, sum(amount) AS spend
    FROM shop_orders
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT user_id, activity_date, coalesce(seen, 0) AS purchase_events,
       coalesce(sold, 0) AS completed_orders, coalesce(spend, 0)::DOUBLE AS order_amount,
       CASE WHEN sold IS NULL THEN 'no_order'
            WHEN seen IS NULL THEN 'no_event'
            ELSE 'count_differs' END AS finding
FROM tracked FULL JOIN booked USING (user_id, activity_date)
WHERE seen IS DISTINCT FROM sold AND user_id IS NOT NULL AND activity_date IS NOT NULL
