SELECT customer_id, date_trunc('month', order_ts)::DATE AS order_month, count(*) AS order_count,
    {{revenue}} AS spend, {{average}} AS avg_order_value
FROM {{facts}}
GROUP BY ALL
