WITH clean AS MATERIALIZED {{clean}}
SELECT unnest(['fact_orders', 'kpis']) AS table_name, count(*) AS row_count, {{revenue}} AS revenue
FROM clean
UNION ALL
SELECT 'dim_customers', count(DISTINCT (customer_id, loyalty_tier)), NULL FROM clean
UNION ALL
SELECT 'dim_products', count(DISTINCT (product_id, category)), NULL FROM clean
UNION ALL
SELECT 'dim_time', count(DISTINCT order_timestamp), NULL FROM clean
UNION ALL
SELECT 'dim_location', count(DISTINCT (city, country)), NULL FROM clean
UNION ALL
SELECT 'dim_payments', count(DISTINCT (payment_type, payment_status)), NULL FROM clean
