WITH members AS (
    SELECT order_id, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM orders_live,
        json_each(if(try(json_type(raw_json)) = 'OBJECT', raw_json, '{}')) AS member
    GROUP BY ALL
)
SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS order_count
FROM members
WHERE NOT list_contains(regexp_split_to_array('{{order_fields}}', ',\s+'), field_name)
GROUP BY ALL
