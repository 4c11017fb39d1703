WITH live AS (
    SELECT order_id, total_amount, {{is_complete}} AS is_complete, row({{fact_fields}}) AS content
    FROM orders_live
), facts AS (
    SELECT order_id, count(*) AS copies, {{exact_revenue}} AS amount,
        list(DISTINCT row({{fact_fields}})) AS contents
    FROM fact_orders
    GROUP BY order_id
)
SELECT
    CASE
        WHEN live.order_id IS NULL THEN 'fact_only'
        WHEN copies IS NULL THEN if(is_complete, 'live_only', 'incomplete')
        WHEN contents IS DISTINCT FROM [content] THEN 'differs'
        WHEN copies > 1 THEN 'repeated'
        ELSE 'match'
    END AS verdict,
    count(*) AS order_count,
    coalesce(sum(copies), 0)::BIGINT AS fact_rows,
    coalesce({{revenue}}, 0) AS live_revenue,
    coalesce(sum(amount), 0)::DOUBLE AS fact_revenue
FROM live FULL JOIN facts USING (order_id)
GROUP BY verdict
