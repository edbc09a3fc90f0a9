WITH entries(parent, child, link, child_record_id, missing_parent_id) AS (
    SELECT 'products', 'order_items', 'product_id', order_id, product_id FROM repaired_items WHERE NOT known_product
    UNION ALL SELECT 'customers', 'orders', 'customer_id', order_id, customer_id
    FROM repaired_orders WHERE NOT known_customer
    UNION ALL SELECT 'orders', 'payments', 'order_id', order_id, order_id FROM repaired_payments WHERE NOT known_order
    UNION ALL SELECT 'orders', 'order_items', 'order_id', order_id, order_id
    FROM repaired_items
    WHERE known_product AND NOT has_good_order
      AND (NOT known_order OR order_id IN (SELECT order_id FROM repaired_items WHERE NOT known_product))
)
SELECT parent || '_staging' AS parent_table, link AS parent_column, child || '_staging' AS child_table,
       link AS child_column, child_record_id, missing_parent_id, 'RESOLVED' AS status
FROM entries
