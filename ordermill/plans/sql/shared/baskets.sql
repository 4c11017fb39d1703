(
    SELECT DISTINCT customer_id, city, date_trunc('hour', order_ts) AS order_hour, product_id
    FROM {{timed_facts}}
)
