WITH judged AS (
    SELECT order_id, msg_offset,
        CASE
            WHEN order_id IS NULL THEN 'rejected'
            WHEN msg_offset > min(msg_offset) OVER (PARTITION BY order_id)
                OR order_id IN (SELECT order_id FROM {{history}}) THEN 'duplicate'
            ELSE 'stored'
        END AS outcome
    FROM {{messages}}
)
SELECT outcome, count(msg_offset) AS message_count, count(DISTINCT order_id) AS order_count,
    max(msg_offset) AS last_offset
FROM (VALUES ('stored'), ('duplicate'), ('rejected')) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
