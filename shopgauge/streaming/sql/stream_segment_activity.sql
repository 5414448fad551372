WITH placed AS (
    SELECT user_id, event_type,
           time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS period_start
    FROM (SELECT DISTINCT * FROM shop_events)
    WHERE event_ts BETWEEN received_ts - INTERVAL 72 HOURS AND received_ts + INTERVAL 1 HOUR
)
SELECT period_start, device, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM placed LEFT JOIN shop_users USING (user_id)
GROUP BY ALL
