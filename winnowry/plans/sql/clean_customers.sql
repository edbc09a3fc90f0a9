SELECT row_pos, customer_id, customer_name, customer_city FROM repaired_customers WHERE is_oldest
