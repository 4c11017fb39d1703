SELECT date_trunc('hour', order_ts) AS hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY sum(quantity) DESC, product_id)::INT
        AS position,
    product_id, sum(quantity)::BIGINT AS units, count(*) AS order_count
FROM {{timed_clean}}
GROUP BY hour_start, product_id
QUALIFY position <= 5
