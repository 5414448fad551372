SELECT traffic_source, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM shop_events
GROUP BY ALL
HAVING purchase_count > 0
