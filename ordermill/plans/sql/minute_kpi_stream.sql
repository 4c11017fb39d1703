SELECT date_trunc('minute', order_ts) AS minute_start, city, count(*) AS order_count, {{kpis}}
FROM {{timed_clean}}
GROUP BY ALL
