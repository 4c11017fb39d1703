WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) AS arrival
    FROM {{messages}}
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour,
    count(order_id) FILTER (arrival = 1) AS stored_count,
    count(order_id) FILTER (arrival > 1) AS duplicate_count,
    count(*) - count(order_id) AS rejected_count,
    sum(count(order_id)) OVER (ORDER BY arrival_hour)::BIGINT AS consumed_so_far
FROM numbered
GROUP BY arrival_hour
