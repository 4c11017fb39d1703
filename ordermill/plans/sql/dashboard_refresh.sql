WITH cities AS (
    SELECT city, {{kpis}} FROM orders_live WHERE city IS NOT NULL GROUP BY city
), charts(metric, city, metric_value) AS (
    SELECT 'revenue_by_city', city, coalesce(revenue, 0) FROM cities
    UNION ALL
    SELECT 'aov_by_city', city, avg_order_value FROM cities
    UNION ALL
    SELECT 'failed_payments_by_city', city, failed_payments FROM cities WHERE failed_payments > 0
    UNION ALL
    SELECT 'cancelled_orders_by_city', city, cancelled_orders FROM cities WHERE cancelled_orders > 0
)
SELECT metric, city, row_number() OVER (PARTITION BY metric ORDER BY city)::INT AS position,
    metric_value
FROM charts
UNION ALL
SELECT 'total_revenue', NULL, 0, coalesce({{revenue}}, 0) FROM orders_live
UNION ALL
SELECT 'total_orders', NULL, 0, count(*) FROM orders_live
UNION ALL
SELECT 'average_order_value', NULL, 0, {{average}} FROM orders_live
