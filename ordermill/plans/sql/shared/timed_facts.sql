(SELECT * FROM {{facts}} WHERE order_ts IS NOT NULL)
