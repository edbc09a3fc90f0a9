SELECT customer_id, row_pos, customer_name, customer_city, count(*) OVER (PARTITION BY customer_id) AS rows_seen
FROM repaired_customers WHERE customer_id IS NOT NULL QUALIFY is_oldest
