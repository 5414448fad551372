WITH assigned AS (
    SELECT DISTINCT ON (experiment_id, user_id) *
    FROM ab_exposures JOIN ab_experiments USING (experiment_id)
    WHERE user_id IS NOT NULL
    ORDER BY exposed_ts, exposure_id
),
units AS (
    SELECT experiment_id, assigned.user_id, variant, variant = control_variant AS is_control,
           count(order_id) > 0 AS converted, coalesce(sum(amount), 0) AS revenue
    FROM assigned
    LEFT JOIN shop_orders sale
        ON sale.user_id = assigned.user_id AND status = 'completed'
       AND order_date BETWEEN exposed_ts::DATE AND coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
),
arms AS (
    SELECT experiment_id, variant, is_control, count(*) AS n, avg(converted::INTEGER) AS rate,
           avg(revenue)::DOUBLE AS mean, stddev_samp(revenue) AS spread
    FROM units
    GROUP BY ALL
),
-- 2.8016 is the sum of the normal distribution's 97.5% and 80% points.
compared AS (
    SELECT experiment_id, arm.variant, arm.n AS users, base.n AS control_users,
           2.8015852181129683 * sqrt(1 / arm.n + 1 / base.n) AS margin,
           margin * sqrt(base.rate * (1 - base.rate)) / nullif(base.rate, 0)
               AS detectable_conversion_lift,
           margin * base.spread / nullif(abs(base.mean), 0) AS detectable_revenue_lift
    FROM arms arm JOIN arms base USING (experiment_id)
    WHERE base.is_control AND NOT arm.is_control
)
SELECT * EXCLUDE (margin),
       ceil(users * pow(detectable_conversion_lift / 0.05, 2))::BIGINT AS users_needed
FROM compared
