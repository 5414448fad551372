WITH trimmed AS (
    SELECT DISTINCT * EXCLUDE (event_type, traffic_source),
           regexp_replace(
               COLUMNS(['event_type', 'traffic_source']),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
           ) AS '\0',
           coalesce(event_date - received_ts::DATE NOT BETWEEN -60 AND 1, true) AS date_repaired
    FROM shop_events
)
SELECT event_id, user_id, if(date_repaired, received_ts::DATE, event_date) AS event_date,
       nullif(nfc_normalize(lower(event_type)), '') AS event_type,
       nullif(nfc_normalize(lower(traffic_source)), '') AS traffic_source,
       event_ts, received_ts, visitor_id, date_repaired
FROM trimmed
