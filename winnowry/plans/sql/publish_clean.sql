WITH published AS (
    SELECT * FROM orders_raw WHERE order_id IS NOT NULL QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id)
),
items AS (
    SELECT * FROM repaired_items WHERE product_id IS NOT NULL
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id, product_id)
)
SELECT order_id, customer_id, p.real_day AS purchased_at, d.real_day AS delivered_at,
       NOT EXISTS (FROM issue_log l WHERE l.record_id = o.order_id AND status = 'OPEN') AS is_valid_for_analysis,
       (SELECT count(*) FROM items i WHERE i.order_id = o.order_id) AS item_count,
       (SELECT count(*) FROM repaired_payments y WHERE y.order_id = o.order_id) AS payment_count,
       (SELECT sum(read_price) FROM items i WHERE i.order_id = o.order_id)::DECIMAL(28, 4) AS price_total,
       (SELECT sum(read_value) FROM repaired_payments y WHERE y.order_id = o.order_id)::DECIMAL(28, 4) AS payment_total
FROM published o
JOIN date_cells p ON p.row_pos = o.row_pos AND p.column_name = 'purchased_at'
JOIN date_cells d ON d.row_pos = o.row_pos AND d.column_name = 'delivered_at'
