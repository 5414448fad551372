WITH units AS (
    SELECT experiment_id, user_id, first(variant ORDER BY exposed_ts, exposure_id) AS assigned,
           count(DISTINCT variant) AS variants
    FROM ab_exposures
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT experiment_id, count(user_id) AS users,
       count(*) FILTER (assigned = control_variant) AS control_users,
       count(*) FILTER (variants > 1) AS crossover_users,
       CASE WHEN users > 0 AND control_share > 0 AND control_share < 1 THEN
           (control_users - users * control_share)
           / sqrt(users * control_share * (1 - control_share))
       END AS z_score,
       abs(z_score) > 3.29 AS ratio_mismatch
FROM ab_experiments LEFT JOIN units USING (experiment_id)
GROUP BY experiment_id, control_share
