WITH dated AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM final_orders WHERE purchased_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS share
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
