SELECT {{fact_fields}}
FROM {{history}} ANTI JOIN fact_orders USING (order_id)
WHERE {{is_complete}}
