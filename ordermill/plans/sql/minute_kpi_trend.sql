SELECT date_trunc('minute', order_ts) AS minute_start, count(*) AS order_count, {{kpis}}
FROM {{timed_facts}}
GROUP BY ALL
