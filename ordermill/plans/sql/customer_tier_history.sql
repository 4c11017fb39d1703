WITH changes AS (
    SELECT customer_id, make_timestamp(epoch_us(loaded_at)) AS valid_from, max(loyalty_tier) AS tier
    FROM dim_customers
    GROUP BY customer_id, loaded_at
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, row_number() OVER in_order::INT AS version, tier AS loyalty_tier,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
