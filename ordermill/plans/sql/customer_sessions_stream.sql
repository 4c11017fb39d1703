WITH marked AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts)
        + INTERVAL 30 MINUTES AS is_break
    FROM {{timed_clean}}
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY customer_id ORDER BY order_ts) AS visit
    FROM marked
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
    count(*) AS order_count, {{revenue}} AS spend
FROM numbered
GROUP BY customer_id, visit
