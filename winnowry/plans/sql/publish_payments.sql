SELECT row_number() OVER (ORDER BY row_pos) AS payment_id, row_pos, order_id, payment_type, read_value AS payment_value
FROM repaired_payments WHERE known_order
