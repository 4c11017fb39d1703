SELECT {{order_fields}}, in_hot, archive_copies FROM {{history}}
