WITH weeks AS (
    SELECT product_id, date_trunc('week', order_ts)::DATE AS week_start,
        sum(quantity)::BIGINT AS units, {{revenue}} AS revenue
    FROM {{timed_facts}}
    GROUP BY ALL
)
SELECT this.*,
    (this.units - sum(if(past.week_start = this.week_start - 7, past.units, 0)))::BIGINT
        AS units_change,
    sum(past.units) / 4 AS avg_units_4w
FROM weeks this JOIN weeks past
    ON past.product_id = this.product_id
    AND past.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY this.product_id, this.week_start, this.units, this.revenue
