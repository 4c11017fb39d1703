WITH lags AS (
    SELECT arrived_at, epoch_us(arrived_at) - epoch_us(order_ts) AS lag FROM {{timed_clean}}
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour,
    count(*) AS message_count,
    count(*) FILTER (lag > 60000000) AS late_count,
    count(*) FILTER (lag < 0) AS early_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_us,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_us,
    max(lag) AS max_lag_us
FROM lags
GROUP BY arrival_hour
