WITH customers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(*) AS order_count, {{exact_revenue}} AS amount, count(*) OVER () AS n
    FROM {{timed_facts}}
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, amount::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INT AS spend_score
FROM customers
