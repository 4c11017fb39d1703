SELECT order_date, city, count(*) AS order_count, count(msg_offset) AS new_orders,
    {{revenue}} AS revenue, {{failure_counts}}
FROM ({{facts}} UNION ALL BY NAME {{clean}})
GROUP BY ALL
