(SELECT *, {{order_ts}} AS order_ts, order_ts::DATE AS order_date FROM fact_orders)
