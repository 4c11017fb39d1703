SELECT dimension, dimension_value, count(*) AS order_count, {{failure_counts}},
    failed_payments / order_count AS failed_rate,
    cancelled_orders / order_count AS cancelled_rate,
    coalesce(
        {{exact_revenue}} FILTER (payment_status = 'failed' OR order_status = 'cancelled'), 0
    )::DOUBLE AS affected_revenue
FROM orders_live UNPIVOT INCLUDE NULLS (
    dimension_value
    FOR dimension IN (city, country, category, product_id, payment_type, loyalty_tier)
)
GROUP BY dimension, dimension_value
