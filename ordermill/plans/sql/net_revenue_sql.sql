SELECT country, city, category, count(*) AS order_count,
    {{revenue}} AS net_revenue, {{average}} AS avg_order_value
FROM fact_orders LEFT JOIN {{current_categories}} USING (product_id)
WHERE payment_status <> 'failed' AND order_status <> 'cancelled'
GROUP BY ALL
HAVING count(*) >= 5
