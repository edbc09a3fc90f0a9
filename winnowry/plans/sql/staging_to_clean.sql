WITH judged AS (
    SELECT 'orders' AS feed, order_id, NULL::DECIMAL(18, 4) AS as_read, NULL::DECIMAL(18, 4) AS repaired,
           known_customer AS cleaned, known_customer AND has_good_item AS fixed,
           known_customer AND order_id IS NOT NULL
               AND row_pos = min(row_pos) OVER (PARTITION BY order_id, known_customer) AS published
    FROM repaired_orders
    UNION ALL
    SELECT 'order_items', order_id, read_price, price, known_product AND known_order, known_product AND has_good_order,
           known_product AND has_good_order AND row_pos = min(row_pos) OVER (PARTITION BY order_id, product_id)
    FROM repaired_items
    UNION ALL
    SELECT 'payments', order_id, read_value, payment_value, known_order, has_good_order AND has_good_item,
           has_good_order
    FROM repaired_payments
),
presence AS (
    SELECT feed, order_id, unnest(['staged', 'cleaned', 'published', 'fixed', 'refreshed']) AS step,
           unnest([true, cleaned, published, fixed, published AND fixed]) AS present,
           unnest([as_read, repaired, repaired, repaired, repaired]) AS amount
    FROM judged
)
SELECT step, feed, count(*) FILTER (present) AS row_count, count(DISTINCT order_id) FILTER (present) AS order_count,
       (sum(amount) FILTER (present))::DECIMAL(28, 4) AS total
FROM presence GROUP BY ALL
