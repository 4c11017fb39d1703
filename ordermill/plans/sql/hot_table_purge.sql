WITH copies AS (
    SELECT order_id, arg_min(row({{order_fields}}), archived_at) AS earliest
    FROM archived_orders GROUP BY order_id
)
SELECT order_id, total_amount, raw_json,
    CASE
        WHEN earliest IS NULL THEN 'not_archived'
        WHEN earliest IS DISTINCT FROM row({{order_fields}}) THEN 'differs'
        WHEN try(json_type(raw_json)) IS DISTINCT FROM 'OBJECT' OR NOT list_has_all(
            regexp_split_to_array('{{order_fields}}', ',\s+'), try(json_keys(raw_json))
        ) THEN 'extra_content'
    END AS keep_reason
FROM orders_live LEFT JOIN copies USING (order_id)
WHERE keep_reason IS NOT NULL
