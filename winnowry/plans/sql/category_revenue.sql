SELECT category, count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(28, 4) AS revenue
FROM final_items JOIN repaired_products USING (product_id) WHERE is_oldest GROUP BY ALL
