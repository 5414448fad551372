WITH assigned AS (
    SELECT DISTINCT ON (experiment_id, user_id) *
    FROM ab_exposures
    WHERE user_id IS NOT NULL
    ORDER BY exposed_ts, exposure_id
)
SELECT experiment_id, variant, count(DISTINCT assigned.user_id) AS users,
       count(DISTINCT bought.user_id) AS conversions, conversions / users AS conversion_rate
FROM assigned
LEFT JOIN shop_events bought
    ON bought.user_id = assigned.user_id AND event_type = 'purchase'
   AND event_ts BETWEEN exposed_ts AND exposed_ts + INTERVAL 168 HOURS
GROUP BY experiment_id, variant
