SELECT row_pos, order_id, customer_id, purchased_at, delivered_at FROM repaired_orders WHERE known_customer
