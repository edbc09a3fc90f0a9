WITH checks(feed, issue_id, place) AS (
    VALUES ('customers', 'I002', 'customer_id'),
           ('orders', 'I009', ''), ('orders', 'I010', ''), ('orders', 'I011', ''), ('orders', 'I017', ''),
           ('order_items', 'I006', 'price'), ('order_items', 'I007', 'price'), ('order_items', 'I007', 'freight_value'),
           ('order_items', 'I011', 'product_id'), ('order_items', 'I011', 'order_id'),
           ('payments', 'I014', 'payment_value'), ('payments', 'I007', 'payment_value'),
           ('payments', 'I011', 'order_id'), ('payments', 'I020', 'order_id')
),
faults(feed, issue_id, place, record_id) AS (
    SELECT 'customers', 'I002', 'customer_id', customer_id FROM customers_raw GROUP BY customer_id HAVING count(*) > 1
    UNION SELECT 'orders', date_issue, '', order_id FROM repaired_orders
    UNION SELECT 'orders', 'I017', '', order_id FROM repaired_orders WHERE NOT has_good_item
    UNION SELECT 'payments', 'I020', 'order_id', order_id FROM repaired_payments WHERE NOT has_good_item
    UNION SELECT feed, 'I011', if(feed = 'orders', '', column_name), record_id FROM orphan_cells
    UNION SELECT feed, 'I007', column_name, record_id FROM judged_amounts WHERE outlying
    UNION SELECT feed, if(feed = 'payments', 'I014', 'I006'), column_name, record_id
    FROM judged_amounts WHERE value IS NOT NULL AND usable IS NULL
)
SELECT issue_log_id, l.issue_id, l.record_id,
       CASE WHEN c.feed IS NULL OR l.record_id IS NULL THEN 'unchecked'
            WHEN p.value IS NULL THEN 'gone' WHEN f.feed IS NULL THEN 'fixed' ELSE 'persists' END AS verdict,
       if(verdict IN ('gone', 'fixed'), 'RESOLVED', 'OPEN') AS status
FROM issue_log l
LEFT JOIN checks c ON c.feed || '_staging' = l.table_name AND c.issue_id = l.issue_id AND c.place IN ('', l.column_name)
LEFT JOIN parent_ids p ON p.parent = c.feed AND p.value = l.record_id
LEFT JOIN faults f ON f.feed = c.feed AND f.issue_id = c.issue_id AND f.place = c.place AND f.record_id = l.record_id
WHERE l.status = 'OPEN'
