SELECT time_bucket(INTERVAL 15 MINUTES, order_ts) - to_minutes(earlier) AS window_start,
    payment_type, count(*) AS order_count,
    count(*) FILTER (payment_status = 'failed') AS failed_payments,
    failed_payments / order_count AS failed_rate,
    order_count >= 10 AND 4 * failed_payments >= order_count AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {{timed_clean}})
GROUP BY window_start, payment_type
