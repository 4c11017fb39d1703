SELECT order_date, city, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    {{revenue}} AS revenue, {{failure_counts}}
FROM {{facts}}
GROUP BY ALL
