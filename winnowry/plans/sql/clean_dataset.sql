SELECT 'customers_staging' AS table_name, row_pos, if(is_oldest, 'kept', 'duplicate') AS outcome,
       NULL::DECIMAL(18, 4) AS amount
FROM repaired_customers
UNION ALL SELECT 'products_staging', row_pos, 'kept', NULL FROM products_raw
UNION ALL SELECT 'orders_staging', row_pos,
       CASE WHEN NOT known_customer THEN 'unknown_customer' WHEN NOT has_good_item THEN 'no_items' ELSE 'kept' END, NULL
FROM repaired_orders
UNION ALL SELECT 'order_items_staging', row_pos,
       CASE WHEN NOT known_product THEN 'unknown_product' WHEN NOT known_order THEN 'unknown_order'
            WHEN NOT has_good_order THEN 'order_removed' ELSE 'kept' END AS outcome,
       if(outcome = 'kept', price, NULL)
FROM repaired_items
UNION ALL SELECT 'payments_staging', row_pos,
       CASE WHEN NOT known_order THEN 'unknown_order' WHEN has_good_order AND has_good_item THEN 'kept'
            ELSE 'order_removed' END AS outcome,
       if(outcome = 'kept', payment_value, NULL)
FROM repaired_payments
