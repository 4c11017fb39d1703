SELECT country, isodow(order_ts)::INT AS weekday, hour(order_ts)::INT AS order_hour,
    count(*) AS order_count, {{revenue}} AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS order_share,
    rank() OVER (PARTITION BY country ORDER BY count(*) DESC)::INT AS load_rank
FROM {{timed_facts}}
GROUP BY country, weekday, order_hour
