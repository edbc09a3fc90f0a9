SELECT row_pos, order_id, payment_type, payment_value
FROM payments_raw ANTI JOIN orders_raw USING (order_id) ANTI JOIN order_items_raw USING (order_id)
