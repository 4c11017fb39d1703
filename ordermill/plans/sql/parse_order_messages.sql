SELECT msg_offset, {{order_fields}}, {{is_complete}} AS is_clean FROM {{messages}}
