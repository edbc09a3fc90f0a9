WITH items AS (
    SELECT * FROM repaired_items WHERE product_id IS NOT NULL
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id, product_id)
),
published AS (
    SELECT customer_id, real_day,
           NOT EXISTS (FROM issue_log l WHERE l.record_id = o.order_id AND status = 'OPEN') AS valid,
           (SELECT sum(read_price) FROM items i WHERE i.order_id = o.order_id) AS prices,
           (SELECT sum(read_value) FROM repaired_payments y WHERE y.order_id = o.order_id) AS payments
    FROM orders_raw o JOIN date_cells d ON d.row_pos = o.row_pos AND d.column_name = 'purchased_at'
    WHERE order_id IS NOT NULL QUALIFY o.row_pos = min(o.row_pos) OVER (PARTITION BY order_id)
)
SELECT customer_id, count(*) FILTER (valid) AS valid_orders, count(*) FILTER (NOT valid) AS excluded_orders,
       min(real_day) FILTER (valid) AS first_purchase, max(real_day) FILTER (valid) AS last_purchase,
       (sum(prices) FILTER (valid))::DECIMAL(28, 4) AS revenue, (sum(payments) FILTER (valid))::DECIMAL(28, 4) AS paid,
       (sum(prices) FILTER (NOT valid))::DECIMAL(28, 4) AS excluded_revenue
FROM (SELECT DISTINCT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
LEFT JOIN published USING (customer_id) GROUP BY ALL
