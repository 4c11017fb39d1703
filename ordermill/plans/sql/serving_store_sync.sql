WITH loads AS (
    SELECT 'fact_orders' AS table_name, loaded_at, city, total_amount FROM fact_orders
    UNION ALL SELECT 'kpi_city', loaded_at, city, total_amount FROM fact_orders
    UNION ALL SELECT 'dim_customers', loaded_at, NULL, NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', loaded_at, NULL, NULL FROM dim_products
), due AS (
    SELECT *, if(loaded_at < TIMESTAMPTZ '2025-05-01 00:00:00+00', 1, 2) AS first_sync FROM loads
)
SELECT sync_number, name AS table_name,
    if(name = 'kpi_city', count(DISTINCT city), count(*) FILTER (first_sync = sync_number))
        AS sent_rows,
    if(name = 'kpi_city', count(DISTINCT city), count(first_sync)) AS stored_rows,
    if(name LIKE 'dim%', NULL, coalesce({{revenue}}, 0)) AS revenue
FROM (VALUES (1), (2), (3)) syncs(sync_number)
CROSS JOIN (VALUES ('fact_orders'), ('kpi_city'), ('dim_customers'), ('dim_products')) names(name)
LEFT JOIN due ON due.table_name = name AND first_sync <= sync_number
GROUP BY sync_number, name
