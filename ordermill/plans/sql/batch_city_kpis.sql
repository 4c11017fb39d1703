SELECT dense_rank() OVER (ORDER BY loaded_at) - 1 AS batch_id,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at, city, count(*) AS order_count, {{kpis}}
FROM fact_orders
GROUP BY fact_orders.loaded_at, city
