(
    SELECT * FROM {{messages}}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) = 1
)
