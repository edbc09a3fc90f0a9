WITH limited AS (
    SELECT *, avg(amount) OVER own + 2 * stddev_samp(amount) OVER own AS exact_limit
    FROM amount_cells WINDOW own AS (PARTITION BY column_name)
),
verdicts(feed, column_name, check_name, hit) AS (
    SELECT feed, '*', 'rows', true FROM raw_rows
    UNION ALL SELECT feed, column_name, 'null', value IS NULL FROM cells
    UNION ALL SELECT feed, names[1], 'duplicate', row_pos > min(row_pos) OVER (PARTITION BY feed, key_fields)
    FROM raw_rows JOIN feeds USING (feed) WHERE len(key_fields) = 1
    UNION ALL SELECT 'orders', 'customer_id', 'orphan', NOT known_customer FROM repaired_orders
    UNION ALL SELECT 'order_items', 'product_id', 'orphan', NOT known_product FROM repaired_items
    UNION ALL SELECT 'payments', 'order_id', 'orphan', NOT known_order FROM repaired_payments
    UNION ALL SELECT feed, column_name, 'unreadable', value IS NOT NULL AND amount IS NULL FROM amount_cells
    UNION ALL SELECT feed, column_name, 'too_low', if(column_name = 'freight_value', amount < 0, amount <= 0)
    FROM amount_cells
    UNION ALL SELECT feed, column_name, 'too_high', amount > exact_limit FROM limited
    WHERE column_name <> 'freight_value'
    UNION ALL SELECT 'order_items', 'freight_value', 'too_high', read_price > 0
        AND read_freight - read_price > read_price
    FROM repaired_items
    UNION ALL SELECT feed, column_name, 'misshapen', NOT shaped FROM date_cells
    UNION ALL SELECT feed, column_name, 'impossible', shaped AND real_day IS NULL FROM date_cells
    UNION ALL SELECT feed, column_name, 'out_of_range', real_day IS NOT NULL AND valid_day IS NULL FROM date_cells
    UNION ALL SELECT 'orders', 'delivered_at', 'before_purchase', d.real_day < p.real_day
    FROM date_cells d JOIN date_cells p USING (row_pos)
    WHERE d.column_name = 'delivered_at' AND p.column_name = 'purchased_at'
)
SELECT feed || '_raw' AS table_name, column_name, check_name, count(*) FILTER (hit) AS hits FROM verdicts GROUP BY ALL
