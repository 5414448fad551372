WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, country, count(*) AS order_count,
           coalesce(sum(amount), 0)::DOUBLE AS gmv
    FROM shop_orders LEFT JOIN shop_users USING (user_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.gmv / nullif(prior.gmv, 0) AS gmv_factor,
       this.order_count / prior.order_count AS volume_factor,
       gmv_factor / volume_factor AS size_factor
FROM weeks this
LEFT JOIN weeks prior
    ON prior.week_start = this.week_start - 7 AND prior.country IS NOT DISTINCT FROM this.country
