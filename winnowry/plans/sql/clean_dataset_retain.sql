SELECT 'orders_staging' AS table_name, row_pos, order_id, if(has_good_item, NULL, 'I017') AS open_issue,
       has_good_item AS for_analysis
FROM repaired_orders WHERE known_customer
UNION ALL SELECT 'order_items_staging', row_pos, order_id, if(has_good_order, NULL, 'I011'), has_good_order
FROM repaired_items WHERE known_product AND known_order
UNION ALL SELECT 'payments_staging', row_pos, order_id, if(has_good_order, NULL, 'I011'), has_good_order
    AND has_good_item
FROM repaired_payments WHERE known_order
