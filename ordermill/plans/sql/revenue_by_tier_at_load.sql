WITH tiers AS (
    SELECT customer_id, loaded_at, max(loyalty_tier) AS loyalty_tier FROM dim_customers GROUP BY ALL
)
SELECT loyalty_tier, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    {{revenue}} AS revenue, {{average}} AS avg_order_value
FROM fact_orders ASOF LEFT JOIN tiers USING (customer_id, loaded_at)
GROUP BY ALL
