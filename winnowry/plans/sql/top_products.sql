WITH totals AS (
    SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, product_id,
           sum(price)::DECIMAL(28, 4) AS revenue, count(*) AS item_count
    FROM final_orders JOIN final_items USING (order_id)
    WHERE price IS NOT NULL AND purchased_at IS NOT NULL GROUP BY ALL
)
SELECT purchase_month, (row_number() OVER (PARTITION BY purchase_month
    ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, revenue, item_count
FROM totals QUALIFY rank_no <= 10
