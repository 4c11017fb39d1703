WITH storable AS (
    SELECT msg_offset, {{order_fields}} FROM {{messages}} WHERE order_id IS NOT NULL
), texts AS (
    -- Adding zero turns -0.0 into 0.0, so that equal amounts have equal text.
    SELECT msg_offset, order_id,
        (COLUMNS('unit_price|discount|tax|shipping_cost|total_amount') + 0.0)::VARCHAR,
        COLUMNS(* EXCLUDE (
            msg_offset, order_id, unit_price, discount, tax, shipping_cost, total_amount
        ))::VARCHAR
    FROM storable
), compared AS (
    SELECT *, first_value(msg_offset) OVER arrivals AS first_offset,
        content IS DISTINCT FROM first_value(content) OVER arrivals AS is_changed
    FROM texts UNPIVOT INCLUDE NULLS (content FOR field IN (* EXCLUDE (msg_offset, order_id)))
    WINDOW arrivals AS (PARTITION BY order_id, field ORDER BY msg_offset)
)
SELECT msg_offset, order_id, first_offset,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (is_changed), '') AS changed_fields
FROM compared
WHERE msg_offset > first_offset
GROUP BY ALL
