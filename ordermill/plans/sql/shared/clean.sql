(
    SELECT *, {{order_ts}} AS order_ts, order_ts::DATE AS order_date
    FROM {{messages}}
    WHERE reason IS NULL
)
