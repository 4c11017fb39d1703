SELECT DISTINCT order_timestamp, order_date AS date,
    hour(order_ts)::INT AS hour, minute(order_ts)::INT AS minute
FROM {{facts}}
