WITH assigned AS (
    SELECT DISTINCT ON (experiment_id, user_id) *
    FROM ab_exposures JOIN ab_experiments USING (experiment_id)
    WHERE user_id IS NOT NULL
    ORDER BY exposed_ts, exposure_id
),
units AS (
    SELECT experiment_id, assigned.user_id, variant, variant = control_variant AS is_control,
           count(order_id) AS sales, coalesce(sum(amount), 0) AS revenue
    FROM assigned
    LEFT JOIN shop_orders sale
        ON sale.user_id = assigned.user_id AND status = 'completed'
       AND order_date BETWEEN exposed_ts::DATE AND coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
),
residuals AS (
    SELECT *, (sum(revenue) OVER arm)::DOUBLE / nullif(sum(sales) OVER arm, 0) AS aov,
           revenue - aov * sales AS residual
    FROM units
    WINDOW arm AS (PARTITION BY experiment_id, variant)
),
arms AS (
    SELECT experiment_id, variant, is_control, sum(sales)::BIGINT AS orders, aov,
           stddev_samp(residual) / sqrt(count(*)) / avg(sales) AS standard_error
    FROM residuals
    GROUP BY ALL
)
SELECT arm.* EXCLUDE (is_control),
       (arm.aov - base.aov) / nullif(sqrt(arm.standard_error ^ 2 + base.standard_error ^ 2), 0)
           AS z_score
FROM arms arm
LEFT JOIN arms base
    ON base.experiment_id = arm.experiment_id AND base.is_control AND NOT arm.is_control
