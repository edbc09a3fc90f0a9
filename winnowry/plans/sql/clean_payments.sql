SELECT row_pos, order_id, payment_type, payment_value FROM repaired_payments WHERE known_order
