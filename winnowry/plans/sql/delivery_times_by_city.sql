WITH timed AS (
    SELECT customer_city, (delivered_at - purchased_at)::INT AS days
    FROM final_orders JOIN repaired_customers USING (customer_id) WHERE is_oldest
)
SELECT customer_city, count(*) AS order_count, count(days) AS timed_count, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM timed GROUP BY ALL
