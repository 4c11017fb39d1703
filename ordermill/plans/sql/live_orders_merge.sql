SELECT {{order_fields}}, false AS is_new FROM orders_live
UNION ALL
SELECT {{order_fields}}, true
FROM {{first_arrivals}}
    ANTI JOIN orders_live USING (order_id)
    ANTI JOIN archived_orders USING (order_id)
