WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE raw_json)::VARCHAR FROM orders_live)
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (*))
), fields AS (
    SELECT field_name, field_name IN (
        'quantity', 'unit_price', 'discount', 'tax', 'shipping_cost', 'total_amount'
    ) AS is_number
    FROM unnest(regexp_split_to_array('{{order_fields}}', ',\s+')) AS names(field_name)
)
SELECT field_name,
    count(cells.field_name) AS row_count,
    count(cells.field_name) - count(content) AS null_count,
    count(*) FILTER (regexp_full_match(content, ' *')) AS blank_count,
    count(*) FILTER (is_number AND try_cast(content AS DOUBLE) < 0) AS negative_count,
    count(DISTINCT if(is_number AND content = '-0.0', '0.0', content)) AS distinct_count
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
