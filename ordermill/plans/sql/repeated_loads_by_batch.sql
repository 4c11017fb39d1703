WITH marked AS (
    SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY order_id) AS is_repeat FROM fact_orders
)
SELECT make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    count(*) AS fact_rows,
    count(*) FILTER (is_repeat) AS repeated_rows,
    repeated_rows / fact_rows AS repeated_share,
    coalesce({{exact_revenue}} FILTER (is_repeat), 0)::DOUBLE AS repeated_revenue
FROM marked
GROUP BY marked.loaded_at
