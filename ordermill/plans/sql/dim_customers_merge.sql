SELECT customer_id, loyalty_tier, bool_and(is_new) AS is_new
FROM (
    SELECT customer_id, loyalty_tier, false AS is_new FROM dim_customers
    UNION ALL
    SELECT customer_id, loyalty_tier, true FROM {{clean}}
)
GROUP BY ALL
