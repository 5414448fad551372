SELECT DISTINCT ON (order_id)
       order_id, sale.user_id, order_date, amount::DOUBLE AS amount,
       event_id AS touch_event_id, traffic_source
FROM shop_orders sale
LEFT JOIN shop_events touch
    ON touch.user_id = sale.user_id AND traffic_source IS NOT NULL
   AND event_date BETWEEN order_date - 7 AND order_date
WHERE status = 'completed'
ORDER BY event_date DESC, event_ts DESC NULLS LAST, event_id DESC
