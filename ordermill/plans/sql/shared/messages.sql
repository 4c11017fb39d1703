(
    -- Payloads are brought to strict JSON: strings get double quotes, and trailing text goes.
    WITH requoted AS (
        SELECT *, regexp_extract(array_to_string(list_transform(
            regexp_extract_all(
                try(decode(payload)), '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.'
            ),
            lambda token: if(
                token[1] = chr(39) AND length(token) > 1,
                '"' || replace(replace(token[2:-2], '\' || chr(39), chr(39)), '"', '\"') || '"',
                token
            )
        ), ''), '(?s)^\s*\{.*\}') AS text
        FROM order_messages
    ), documents AS (
        SELECT *, if(json_valid(text), text, NULL)::JSON AS doc FROM requoted
    ), typed AS (
        SELECT *,
            list_transform(
                json_extract(
                    doc, ['unit_price', 'discount', 'tax', 'shipping_cost', 'total_amount']
                ),
                lambda member: nullif(member::VARCHAR, 'null')
            ) AS money_texts,
            list_transform(money_texts, lambda member: try_cast(member AS DOUBLE)) AS numbers,
            list_transform(numbers, lambda number: if(abs(number) < 1e16, number, NULL)) AS money
        FROM documents
    )
    SELECT
        msg_offset,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        octet_length(payload)::INT AS payload_bytes,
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
        doc ->> 'order_status' AS order_status,
        CASE
            WHEN payload IS NULL OR regexp_full_match(try(decode(payload)), '\s*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_count(money_texts) > list_count(numbers)
                OR quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL THEN 'type_mismatch'
            WHEN list_count(numbers) < 5 OR list_contains(numbers, 'NaN'::DOUBLE)
                OR order_id || order_timestamp || customer_id || product_id || category || quantity
                    || payment_type || payment_status || city || country || loyalty_tier
                    || order_status IS NULL THEN 'incomplete'
            WHEN list_count(money) < 5 THEN 'out_of_range'
        END AS reason
    FROM typed
)
