WITH children AS (
    SELECT feed || '_staging' AS table_name, row_pos, fields[1] AS order_id, fields[2] AS reference,
           EXISTS (FROM orphan_records
                   WHERE child_table = feed || '_staging' AND child_record_id = fields[1]) AS covered
    FROM raw_rows WHERE feed IN ('orders', 'order_items', 'payments')
),
staged_orders AS (
    FROM children
    WHERE table_name = 'orders_staging' AND (NOT covered OR reference IN (SELECT customer_id FROM customers_raw))
),
covered_rows AS (
    SELECT *, CASE table_name WHEN 'orders_staging' THEN row_pos IN (SELECT row_pos FROM staged_orders)
                  ELSE order_id IN (SELECT order_id FROM staged_orders)
                       AND (table_name = 'payments_staging' OR reference IN (SELECT product_id FROM products_raw))
              END IS TRUE AS returns
    FROM children WHERE covered
)
SELECT table_name, row_pos AS row_id, order_id, if(returns, 'restored', 'waiting') AS state FROM covered_rows
UNION ALL
SELECT 'orphan_records', orphan_id, child_record_id,
       if(status = 'OPEN' AND (SELECT bool_and(returns) FROM covered_rows
                               WHERE table_name = child_table AND order_id = child_record_id), 'RESOLVED', status)
FROM orphan_records
