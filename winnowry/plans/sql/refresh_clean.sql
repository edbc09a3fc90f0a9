SELECT 'orders_clean' AS table_name, min(row_pos) AS row_pos, order_id, bool_or(has_good_item) AS kept,
       NULL::BIGINT AS old_payment_id, NULL::BIGINT AS new_payment_id
FROM repaired_orders WHERE known_customer AND order_id IS NOT NULL GROUP BY order_id
UNION ALL SELECT 'order_items_clean', row_pos, order_id, true, NULL, NULL FROM final_items
UNION ALL SELECT 'payments_clean', row_pos, order_id, has_good_item, row_number() OVER (ORDER BY row_pos),
       if(has_good_item, row_number() OVER (PARTITION BY has_good_item ORDER BY row_pos), NULL)
FROM repaired_payments WHERE has_good_order
