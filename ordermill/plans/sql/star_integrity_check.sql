WITH used AS (
    SELECT 'dim_customers' AS dimension, customer_id AS key_value, count(*) AS facts
    FROM fact_orders GROUP BY customer_id
    UNION ALL
    SELECT 'dim_products', product_id, count(*) FROM fact_orders GROUP BY product_id
), defined AS (
    SELECT 'dim_customers' AS dimension, customer_id AS key_value,
        count(*) AS entries, count(DISTINCT loyalty_tier) AS variants
    FROM dim_customers GROUP BY customer_id
    UNION ALL
    SELECT 'dim_products', product_id, count(*), count(DISTINCT category)
    FROM dim_products GROUP BY product_id
)
SELECT dimension, key_value,
    CASE
        WHEN entries IS NULL THEN 'missing'
        WHEN facts IS NULL THEN 'unused'
        WHEN variants > 1 THEN 'conflicting'
        WHEN entries > 1 THEN 'repeated'
    END AS problem,
    coalesce(facts, 0) AS fact_rows,
    coalesce(entries, 0) AS dim_rows,
    coalesce(variants, 0) AS distinct_values
FROM used FULL JOIN defined USING (dimension, key_value)
WHERE problem IS NOT NULL
