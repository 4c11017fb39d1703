(SELECT * FROM {{clean}} WHERE order_ts IS NOT NULL)
