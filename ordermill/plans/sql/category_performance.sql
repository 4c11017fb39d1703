SELECT category, count(*) AS order_count, count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS units, {{revenue}} AS revenue, {{average}} AS avg_order_value
FROM fact_orders LEFT JOIN {{current_categories}} USING (product_id)
GROUP BY category
