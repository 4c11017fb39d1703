WITH arrays AS (
    SELECT file_name, if(try(json_type(file_text)) = 'ARRAY', file_text, '[]') -> '$[*]' AS docs
    FROM archive_files
), records AS (
    SELECT file_name, generate_subscripts(docs, 1)::INT AS position, unnest(docs) AS doc
    FROM arrays
    WHERE list_bool_and(list_transform(docs, lambda doc: coalesce(json_type(doc), '') = 'OBJECT'))
), typed AS (
    SELECT *, list_transform(
        json_extract(doc, ['unit_price', 'discount', 'tax', 'shipping_cost', 'total_amount']),
        lambda member: if(abs(try_cast(member::VARCHAR AS DOUBLE)) < 1e16, member::DOUBLE, NULL)
    ) AS money
    FROM records
)
SELECT file_name, position,
    try_strptime(file_name, 'archive_%Y%m%d%H%M%S.json') AS archived_at,
    doc ->> 'order_id' AS order_id,
    doc ->> 'order_timestamp' AS order_timestamp,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'product_id' AS product_id,
    doc ->> 'category' AS category,
    if(json_type(doc, 'quantity') LIKE '%INT', try_cast(doc ->> 'quantity' AS INT), NULL)
        AS quantity,
    money[1] AS unit_price,
    money[2] AS discount,
    money[3] AS tax,
    money[4] AS shipping_cost,
    money[5] AS total_amount,
    doc ->> 'payment_type' AS payment_type,
    doc ->> 'payment_status' AS payment_status,
    doc ->> 'city' AS city,
    doc ->> 'country' AS country,
    doc ->> 'loyalty_tier' AS loyalty_tier,
    doc ->> 'order_status' AS order_status
FROM typed
