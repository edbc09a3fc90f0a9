-- Common table expressions that every statement may use.

-- The five raw tables in one shape.
raw_rows AS (
    SELECT 'customers' AS feed, row_pos, loaded_at, [customer_id, customer_name, customer_city] AS fields,
           [customer_id] AS key_fields
    FROM customers_raw
    UNION ALL SELECT 'products', row_pos, loaded_at, [product_id, product_name, category], [product_id]
    FROM products_raw
    UNION ALL SELECT 'orders', row_pos, loaded_at, [order_id, customer_id, purchased_at, delivered_at], [order_id]
    FROM orders_raw
    UNION ALL SELECT 'order_items', row_pos, loaded_at, [order_id, product_id, price, freight_value],
                     [order_id, product_id]
    FROM order_items_raw
    UNION ALL SELECT 'payments', row_pos, loaded_at, [order_id, payment_type, payment_value], NULL
    FROM payments_raw
),
feeds(feed, names) AS (
    VALUES ('customers', ['customer_id', 'customer_name', 'customer_city']),
           ('products', ['product_id', 'product_name', 'category']),
           ('orders', ['order_id', 'customer_id', 'purchased_at', 'delivered_at']),
           ('order_items', ['order_id', 'product_id', 'price', 'freight_value']),
           ('payments', ['order_id', 'payment_type', 'payment_value'])
),
text_columns AS (SELECT feed, unnest(names) AS column_name FROM feeds),
cells AS (
    SELECT feed, row_pos, fields[1] AS record_id, unnest(names) AS column_name, unnest(fields) AS value
    FROM raw_rows JOIN feeds USING (feed)
),

-- Amounts.
amount_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS amount
    FROM cells WHERE column_name IN ('price', 'freight_value', 'payment_value')
),
usable_amounts AS (
    SELECT *, CASE WHEN amount > 0 OR column_name = 'freight_value' THEN amount END AS usable FROM amount_cells
),
cleaning_limits AS (
    SELECT column_name, avg(usable) + 2 * stddev_samp(usable) AS exact_limit FROM usable_amounts GROUP BY ALL
),
judged_amounts AS (
    SELECT *, coalesce(usable > exact_limit, false) AS outlying,
           if(outlying, round(exact_limit, 2)::DECIMAL(18, 4), usable) AS capped
    FROM usable_amounts JOIN cleaning_limits USING (column_name)
),

-- Dates.
date_cells AS (
    SELECT *, regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS shaped,
           CASE WHEN shaped AND value >= '0001' THEN try_cast(value AS DATE) END AS real_day,
           CASE WHEN real_day BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' THEN real_day END AS valid_day
    FROM cells WHERE column_name IN ('purchased_at', 'delivered_at')
),

-- Delivered records.
parsed_records AS (
    SELECT *,
           regexp_full_match(record_text, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*') AS well_quoted,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f <> '' THEN f END
            FOR f IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
           well_quoted AND coalesce(len(fields) = len(names), false) AS sound
    FROM landing_records LEFT JOIN feeds USING (feed) WHERE record_no > 0
),
whole_file_records AS (SELECT * FROM parsed_records QUALIFY bool_and(sound) OVER (PARTITION BY file_name)),

-- Free text.
spellings AS (
    SELECT value, has_digits,
           regexp_replace(value, '[^A-Za-zÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç0-9'' ]', '', 'g') AS allowed,
           if(has_digits, allowed, regexp_replace(allowed, '[0-9]', '', 'g')) AS kept,
           lower(strip_accents(trim(regexp_replace(kept, ' +', ' ', 'g')))) AS folded,
           array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(folded, '[^ '']*[ '']?')],
               '') AS normalized
    FROM (
        SELECT value, feed = 'products' AS has_digits
        FROM cells WHERE column_name IN ('customer_name', 'customer_city', 'product_name', 'category')
        UNION SELECT unnest(fields), false FROM parsed_records WHERE feed = 'customers'
    )
),
text_cells AS (
    SELECT c.*, s.kept, s.folded,
           if(column_name = 'category' AND s.normalized IN ('Eletranicos', 'Eletronic'), 'Eletronicos', s.normalized)
               AS normalized
    FROM cells c LEFT JOIN spellings s ON s.value = c.value AND s.has_digits = (c.feed = 'products')
    WHERE column_name IN ('customer_name', 'customer_city', 'product_name', 'category')
),

-- Every input row with its repaired values and the state of its links.
repaired_customers AS (
    SELECT r.row_pos, customer_id, n.normalized AS customer_name, c.normalized AS customer_city,
           r.row_pos = min(r.row_pos) OVER (PARTITION BY customer_id) AS is_oldest
    FROM customers_raw r
    JOIN text_cells n ON n.row_pos = r.row_pos AND n.column_name = 'customer_name'
    JOIN text_cells c ON c.row_pos = r.row_pos AND c.column_name = 'customer_city'
),
repaired_products AS (
    SELECT r.row_pos, product_id, n.normalized AS product_name, c.normalized AS category,
           r.row_pos = min(r.row_pos) OVER (PARTITION BY product_id) AS is_oldest
    FROM products_raw r
    JOIN text_cells n ON n.row_pos = r.row_pos AND n.column_name = 'product_name'
    JOIN text_cells c ON c.row_pos = r.row_pos AND c.column_name = 'category'
),
good_orders AS (SELECT * FROM orders_raw SEMI JOIN customers_raw USING (customer_id)),
good_items AS (SELECT * FROM order_items_raw SEMI JOIN products_raw USING (product_id)),
order_links AS (
    SELECT feed, row_pos,
           coalesce(fields[1] IN (SELECT order_id FROM orders_raw), false) AS known_order,
           coalesce(fields[1] IN (SELECT order_id FROM good_orders), false) AS has_good_order,
           coalesce(fields[1] IN (SELECT order_id FROM good_items), false) AS has_good_item
    FROM raw_rows WHERE feed IN ('orders', 'order_items', 'payments')
),
repaired_orders AS (
    SELECT r.row_pos, order_id, customer_id, p.valid_day AS purchased_at,
           if(d.valid_day < p.valid_day, NULL, d.valid_day) AS delivered_at,
           CASE WHEN p.valid_day IS NULL OR d.valid_day IS NULL THEN 'I009'
                WHEN d.valid_day < p.valid_day THEN 'I010' END AS date_issue,
           concat('purchased_at: ', p.value, ', delivered_at: ', d.value) AS date_texts,
           r.row_pos IN (SELECT row_pos FROM good_orders) AS known_customer, l.has_good_item
    FROM orders_raw r
    JOIN date_cells p ON p.row_pos = r.row_pos AND p.column_name = 'purchased_at'
    JOIN date_cells d ON d.row_pos = r.row_pos AND d.column_name = 'delivered_at'
    JOIN order_links l ON l.row_pos = r.row_pos AND l.feed = 'orders'
),
repaired_items AS (
    SELECT r.row_pos, order_id, product_id, p.capped AS price,
           if(f.amount > 2 * p.capped::DECIMAL(20, 4), 2 * p.capped, f.amount)::DECIMAL(18, 4) AS freight_value,
           p.amount AS read_price, f.amount AS read_freight, f.outlying AS outlying_freight, r.loaded_at,
           r.row_pos IN (SELECT row_pos FROM good_items) AS known_product, l.known_order, l.has_good_order
    FROM order_items_raw r
    JOIN judged_amounts p ON p.row_pos = r.row_pos AND p.column_name = 'price'
    JOIN judged_amounts f ON f.row_pos = r.row_pos AND f.column_name = 'freight_value'
    JOIN order_links l ON l.row_pos = r.row_pos AND l.feed = 'order_items'
),
repaired_payments AS (
    SELECT r.row_pos, order_id, payment_type, v.capped AS payment_value, v.amount AS read_value, r.loaded_at,
           l.known_order, l.has_good_order, l.has_good_item
    FROM payments_raw r
    JOIN judged_amounts v ON v.row_pos = r.row_pos AND v.column_name = 'payment_value'
    JOIN order_links l ON l.row_pos = r.row_pos AND l.feed = 'payments'
),
relations(feed, column_name, parent) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'product_id', 'products'),
           ('order_items', 'order_id', 'orders'), ('payments', 'order_id', 'orders')
),
parent_ids AS (SELECT feed AS parent, fields[1] AS value, min(loaded_at) AS loaded_at FROM raw_rows GROUP BY ALL),
orphan_cells AS (SELECT * FROM cells JOIN relations USING (feed, column_name)
    ANTI JOIN parent_ids USING (parent, value)),

-- The rows that reach the clean layer.
final_orders AS (
    SELECT * FROM repaired_orders WHERE known_customer AND has_good_item
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id)
),
final_items AS (
    SELECT * FROM repaired_items WHERE known_product AND has_good_order
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id, product_id)
),

-- What each order cost and what was paid for it.
balances AS (
    WITH items AS (
        SELECT order_id, if(read_price > 0, read_price, NULL) AS price,
               if(read_freight >= 0, read_freight, NULL) AS freight
        FROM repaired_items QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id, product_id)
    ),
    costs AS (
        SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight), 0) AS cost,
               count(price) + count(freight) < 2 * count(*) AS cost_unsure
        FROM items GROUP BY ALL
    ),
    receipts AS (
        SELECT order_id, sum(read_value) FILTER (read_value > 0) AS received,
               count(payment_value) < count(*) AS paid_unsure
        FROM repaired_payments GROUP BY ALL
    )
    SELECT order_id, coalesce(cost, 0)::DECIMAL(28, 4) AS due, coalesce(received, 0)::DECIMAL(28, 4) AS paid,
           CASE WHEN cost_unsure IS NULL THEN 'no_items' WHEN paid_unsure IS NULL THEN 'no_payments'
                WHEN cost_unsure OR paid_unsure THEN 'incomplete' WHEN due - paid > 0.01 THEN 'underpaid'
                WHEN paid - due > 0.01 THEN 'overpaid' ELSE 'balanced' END AS verdict
    FROM (SELECT DISTINCT order_id FROM orders_raw WHERE order_id IS NOT NULL)
    LEFT JOIN costs USING (order_id) LEFT JOIN receipts USING (order_id)
),

-- The orders that an earlier cleaning run removed.
removed_orders AS (
    SELECT DISTINCT record_id FROM issue_log
    WHERE issue_id = 'I011' AND table_name = 'orders_staging' AND status = 'RESOLVED' AND record_id IS NOT NULL
)
