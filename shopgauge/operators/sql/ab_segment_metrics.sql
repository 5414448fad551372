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
    SELECT experiment_id, variant, device, is_control,
           count(*) AS n, count(*) FILTER (converted) AS won,
           avg(converted::INTEGER) AS rate, avg(revenue)::DOUBLE AS mean,
           var_samp(revenue) * (min(revenue) < max(revenue))::INTEGER AS spread
    FROM units LEFT JOIN shop_users USING (user_id)
    GROUP BY ALL
)
SELECT arm.experiment_id, arm.variant, arm.device, arm.n AS users, arm.won AS conversions,
       arm.rate AS conversion_rate, arm.rate / nullif(base.rate, 0) - 1 AS lift,
       (arm.rate - base.rate) / nullif(sqrt(
           (arm.won + base.won) / (arm.n + base.n) * (1 - (arm.won + base.won) / (arm.n + base.n))
           * (1 / arm.n + 1 / base.n)
       ), 0) AS z_score,
       arm.mean AS revenue_per_user,
       (arm.mean - base.mean) / nullif(sqrt(arm.spread / arm.n + base.spread / base.n), 0)
           AS welch_t
FROM arms arm
LEFT JOIN arms base
    ON base.experiment_id = arm.experiment_id AND base.is_control AND NOT arm.is_control
   AND base.device IS NOT DISTINCT FROM arm.device
