WITH daily AS (
    SELECT order_date, count(*) AS order_count, coalesce({{exact_revenue}}, 0) AS amount
    FROM {{history}}
    WHERE order_date IS NOT NULL
    GROUP BY order_date
)
SELECT this.order_date, this.order_count, this.amount::DOUBLE AS revenue,
    sum(past.amount) FILTER (past.order_date > this.order_date - 7)::DOUBLE AS revenue_7d,
    sum(past.amount)::DOUBLE AS running_revenue,
    revenue / nullif(sum(past.amount) FILTER (past.order_date = this.order_date - 7), 0)
        AS week_ratio
FROM daily this JOIN daily past ON past.order_date <= this.order_date
GROUP BY this.order_date, this.order_count, this.amount
