WITH priced AS (
    SELECT *, unit_price::DECIMAL(28, 2) AS price,
        round(price * 0.10, 2) AS rebate, round(price * 0.08, 2) AS levy
    FROM orders_live
)
SELECT order_id, rebate::DOUBLE AS discount, levy::DOUBLE AS tax,
    (price * quantity - rebate + levy + shipping_cost::DECIMAL(18, 2))::DOUBLE AS total_amount,
    total_amount AS previous_total
FROM priced
