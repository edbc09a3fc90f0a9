WITH findings(issue_id, table_name, column_name, record_id, detected_value) AS (
    SELECT 'I011', 'order_items_staging', 'product_id', order_id, product_id FROM repaired_items WHERE NOT known_product
    UNION ALL SELECT 'I011', 'orders_staging', 'customer_id', order_id, customer_id
    FROM repaired_orders WHERE NOT known_customer
    UNION ALL SELECT 'I011', 'order_items_staging', 'order_id', order_id, order_id
    FROM repaired_items WHERE known_product AND NOT has_good_order
    UNION ALL SELECT 'I011', 'payments_staging', 'order_id', order_id, order_id
    FROM repaired_payments WHERE NOT has_good_order
    UNION ALL SELECT 'I017', 'orders_staging', 'order_id', order_id, order_id FROM repaired_orders
    WHERE NOT has_good_item
    UNION ALL SELECT 'I020', 'payments_staging', 'order_id', order_id, order_id
    FROM repaired_payments WHERE known_order AND NOT has_good_item
)
SELECT *, if(issue_id = 'I011', 'HIGH', 'MEDIUM') AS severity, 'RESOLVED' AS status FROM findings
