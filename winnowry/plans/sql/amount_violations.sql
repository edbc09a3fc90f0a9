SELECT a.column_name, a.row_pos, a.record_id AS order_id,
       CASE WHEN a.amount IS NULL THEN 'unreadable'
            WHEN a.column_name <> 'freight_value' THEN if(a.amount <= 0, 'not_positive', NULL)
            WHEN a.amount < 0 THEN 'negative'
            WHEN p.amount > 0 AND a.amount - p.amount > p.amount THEN 'above_twice_price' END AS rule,
       a.value
FROM amount_cells a LEFT JOIN amount_cells p ON p.feed = a.feed AND p.row_pos = a.row_pos AND p.column_name = 'price'
WHERE a.value IS NOT NULL AND rule IS NOT NULL
