SELECT taken_at AS archived_at, strftime(taken_at, 'archive_%Y%m%d%H%M%S') AS archive_name,
    count(*) AS record_count, min(order_ts) AS min_order_ts, max(order_ts) AS max_order_ts
FROM (
    SELECT make_timestamp(epoch_us(archived_at)) AS taken_at, {{order_ts}} AS order_ts
    FROM archived_orders
)
GROUP BY taken_at
