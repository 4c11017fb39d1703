SELECT {{order_fields}}, msg_offset, payload_bytes FROM {{first_arrivals}}
