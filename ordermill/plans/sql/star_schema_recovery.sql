SELECT msg_offset, {{fact_fields}} FROM {{clean}}
