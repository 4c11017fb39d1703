WITH gaps AS (
    SELECT customer_id, micros - lag(micros) OVER (PARTITION BY customer_id ORDER BY micros) AS gap
    FROM (SELECT DISTINCT customer_id, epoch_us(order_ts) AS micros FROM {{timed_facts}})
)
SELECT customer_id, count(*) AS purchases, avg(gap) / 1e6 AS mean_gap_seconds,
    median(gap) / 1e6 AS median_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
