WITH orders AS (
    SELECT count(*) AS copies, count(DISTINCT row({{order_fields}})) AS variants,
        first({{order_ts}} ORDER BY archived_at)::DATE AS order_date,
        first(total_amount ORDER BY archived_at) AS total_amount
    FROM archived_orders
    GROUP BY order_id
)
SELECT order_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(*) FILTER (variants > 1) AS conflicting_orders, {{revenue}} AS revenue
FROM orders
GROUP BY order_date
