WITH timed AS (
    SELECT *, {{order_ts}} AS order_ts FROM {{messages}} WHERE order_id IS NOT NULL
), running AS (
    SELECT *,
        max(least(order_ts, arrived_at)) FILTER (order_ts IS NOT NULL) OVER (ORDER BY msg_offset)
            AS latest
    FROM timed
), clocked AS (
    SELECT *, epoch_us(coalesce(latest, min(latest) OVER (), TIMESTAMP 'epoch')) AS clock
    FROM running
)
SELECT {{order_fields}}, msg_offset, payload_bytes
FROM clocked
QUALIFY coalesce(clock - lag(clock) OVER (PARTITION BY order_id ORDER BY msg_offset) > 3.6e9, true)
