SELECT msg_offset, reason,
    CASE
        WHEN reason IN ('empty', 'malformed') THEN reason
        WHEN order_id IS NULL THEN 'missing_key'
    END AS live_reason,
    payload_bytes
FROM {{messages}}
WHERE reason IS NOT NULL
