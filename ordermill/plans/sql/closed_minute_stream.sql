-- For a backlog that is read in one batch, when the watermark still stands at 1970.
SELECT date_trunc('minute', order_ts) AS minute_start, count(*) AS order_count,
    {{revenue}} AS revenue
FROM {{timed_clean}}
WHERE order_ts >= TIMESTAMP '1970-01-01'
GROUP BY minute_start
QUALIFY minute_start + INTERVAL 61 MINUTES <= max(max(order_ts)) OVER ()
