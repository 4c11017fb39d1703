WITH orders AS MATERIALIZED (
    SELECT * FROM {{clean}}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) = 1
)
SELECT failure.order_id, failure.customer_id, failure.product_id, retry.order_id AS retry_order_id,
    (epoch_us(retry.order_ts) - epoch_us(failure.order_ts)) / 1e6 AS wait_seconds
FROM orders failure LEFT JOIN orders retry
    ON retry.customer_id = failure.customer_id AND retry.product_id = failure.product_id
    AND retry.payment_status = 'success'
    AND retry.order_ts > failure.order_ts AND retry.order_ts <= failure.order_ts + INTERVAL 1 HOUR
WHERE failure.payment_status = 'failed' AND failure.order_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY failure.order_id ORDER BY retry.order_ts, retry.msg_offset
) = 1
