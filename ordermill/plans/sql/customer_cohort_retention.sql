WITH placed AS (
    SELECT *, date_trunc('week', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM {{timed_facts}}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, {{revenue}} AS revenue
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
