SELECT order_date, count(*) AS row_count, sum(strlen(raw_json))::BIGINT AS size_bytes,
    if(order_date IS NULL, NULL, sum(size_bytes) OVER (ORDER BY order_date DESC NULLS LAST))
        / 1048576 AS retained_mb
FROM {{live}}
GROUP BY order_date
