WITH loaded AS (SELECT feed, fields[1] AS id, fields[2] AS other_id FROM whole_file_records),
usable_items AS (
    SELECT * FROM loaded WHERE feed = 'order_items' AND other_id IN (SELECT id FROM loaded WHERE feed = 'products')
),
kept_orders AS (
    SELECT * FROM loaded
    WHERE feed = 'orders' AND other_id IN (SELECT id FROM loaded WHERE feed = 'customers')
      AND id IN (SELECT id FROM usable_items)
),
sizes(feed, staging_rows, clean_rows) AS (
    SELECT 'customers', count(DISTINCT [id]), count(DISTINCT id) FROM loaded WHERE feed = 'customers'
    UNION ALL SELECT 'products', count(*), count(DISTINCT id) FROM loaded WHERE feed = 'products'
    UNION ALL SELECT 'orders', count(*), count(DISTINCT id) FROM kept_orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT [id, other_id])
    FROM usable_items SEMI JOIN kept_orders USING (id)
    UNION ALL SELECT 'payments', count(*), count(*) FROM loaded SEMI JOIN kept_orders USING (id) WHERE feed = 'payments'
)
SELECT feed, (SELECT count(*) FROM loaded WHERE loaded.feed = sizes.feed) AS raw_rows, staging_rows, clean_rows
FROM sizes
