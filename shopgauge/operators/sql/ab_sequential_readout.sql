WITH assigned AS (
    SELECT DISTINCT ON (experiment_id, user_id) *
    FROM ab_exposures JOIN ab_experiments USING (experiment_id)
    WHERE user_id IS NOT NULL
    ORDER BY exposed_ts, exposure_id
),
units AS (
    SELECT experiment_id, assigned.user_id, variant, variant = control_variant AS is_control,
           exposed_ts::DATE AS exposed_on, min(order_date) AS converted_on
    FROM assigned
    LEFT JOIN shop_orders sale
        ON sale.user_id = assigned.user_id AND status = 'completed'
       AND order_date BETWEEN exposed_ts::DATE AND coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
),
arms AS (
    SELECT experiment_id, variant, is_control, day, count(*) FILTER (exposed_on <= day) AS n,
           count(*) FILTER (converted_on <= day) AS won, won / nullif(n, 0) AS rate
    FROM units
    JOIN (SELECT DISTINCT experiment_id, unnest([exposed_on, converted_on]) AS day FROM units)
        USING (experiment_id)
    WHERE day IS NOT NULL
    GROUP BY experiment_id, variant, is_control, day
),
compared AS (
    SELECT arm.*, (arm.won + base.won) / nullif(arm.n + base.n, 0) AS pooled,
           nullif(pooled * (1 - pooled) * (1 / nullif(arm.n, 0) + 1 / nullif(base.n, 0)), 0) AS v,
           sqrt(v / (v + 4e-4)) * exp(4e-4 * (arm.rate - base.rate) ^ 2 / (2 * v * (v + 4e-4)))
               AS likelihood_ratio
    FROM arms arm
    LEFT JOIN arms base
        ON base.experiment_id = arm.experiment_id AND base.day = arm.day
       AND base.is_control AND NOT arm.is_control
)
SELECT experiment_id, variant, day, n AS users, won AS conversions, rate AS conversion_rate,
       min(if(likelihood_ratio < 1, 1, 1 / likelihood_ratio)) OVER so_far AS p_value
FROM compared
WINDOW so_far AS (PARTITION BY experiment_id, variant ORDER BY day)
