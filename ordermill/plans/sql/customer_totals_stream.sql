SELECT customer_id, count(*) AS order_count, {{revenue}} AS spend, max(order_ts) AS last_order_ts,
    arg_max(loyalty_tier, msg_offset) AS streamed_tier
FROM ({{facts}} UNION ALL BY NAME {{clean}})
GROUP BY customer_id
