WITH audited AS (
    SELECT *, unit_price::DECIMAL(28, 2) * quantity - discount::DECIMAL(18, 2)
            + tax::DECIMAL(18, 2) + shipping_cost::DECIMAL(18, 2) AS expected,
        total_amount::DECIMAL(18, 2) - expected AS excess
    FROM fact_orders
)
SELECT order_id, make_timestamp(epoch_us(loaded_at)) AS loaded_at, total_amount,
    expected::DOUBLE AS expected_total, excess::DOUBLE AS difference
FROM audited
WHERE abs(excess) > 0.005 * (abs(quantity::BIGINT) + 1)
