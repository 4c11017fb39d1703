SELECT *, discount / nullif(gross, 0) AS discount_share
FROM (
    SELECT country, date_trunc('month', order_ts)::DATE AS order_month,
        sum(unit_price::DECIMAL(28, 2) * quantity)::DOUBLE AS gross,
        sum(discount::DECIMAL(18, 2))::DOUBLE AS discount,
        sum(tax::DECIMAL(18, 2))::DOUBLE AS tax,
        sum(shipping_cost::DECIMAL(18, 2))::DOUBLE AS shipping,
        {{revenue}} AS revenue
    FROM {{facts}}
    GROUP BY ALL
)
