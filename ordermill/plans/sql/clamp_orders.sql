SELECT order_id,
    if(quantity < 1, 1, quantity) AS quantity,
    if(unit_price < 5, 5, unit_price) AS unit_price,
    if(shipping_cost < 3, 3, shipping_cost) AS shipping_cost,
    coalesce(quantity < 1 OR unit_price < 5 OR shipping_cost < 3, false) AS was_clamped
FROM orders_live
