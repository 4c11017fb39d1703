SELECT order_date, count(*) AS record_count, {{revenue}} AS revenue,
    min(order_ts) AS min_order_ts, max(order_ts) AS max_order_ts
FROM {{live}}
GROUP BY order_date
