(
    SELECT *, {{order_ts}} AS order_ts, order_ts::DATE AS order_date,
        bool_or(archived_at IS NULL) OVER copies AS in_hot,
        count(archived_at) OVER copies AS archive_copies
    FROM (FROM archived_orders UNION ALL BY NAME FROM orders_live)
    WINDOW copies AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (copies ORDER BY archived_at NULLS LAST) = 1
)
