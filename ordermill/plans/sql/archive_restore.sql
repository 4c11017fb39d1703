SELECT {{order_fields}}, make_timestamp(epoch_us(archived_at)) AS archived_at
FROM {{history}}
WHERE NOT in_hot AND order_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-11'
