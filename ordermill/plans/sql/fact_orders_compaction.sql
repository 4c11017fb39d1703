SELECT {{fact_fields}},
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    count(*) OVER (PARTITION BY order_id) AS copies
FROM fact_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, {{fact_fields}}) = 1
