SELECT DISTINCT *, if(received_ts > event_ts + INTERVAL 72 HOURS, 'late', 'main') AS destination
FROM shop_events
