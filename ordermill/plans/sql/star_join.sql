WITH tiers AS (
    SELECT customer_id,
        first(loyalty_tier ORDER BY loaded_at DESC, loyalty_tier DESC) AS loyalty_tier
    FROM dim_customers
    GROUP BY ALL
)
SELECT {{fact_fields}}, loyalty_tier, category,
    order_date, hour(order_ts)::INT AS order_hour, minute(order_ts)::INT AS order_minute
FROM {{facts}}
    LEFT JOIN tiers USING (customer_id)
    LEFT JOIN {{current_categories}} USING (product_id)
