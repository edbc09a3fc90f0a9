SELECT order_id, product_id, customer_id, purchased_at, price, customer_key, product_key,
       coalesce(strftime(purchased_at, '%Y%m%d')::BIGINT, 0) AS date_key
FROM final_orders JOIN final_items USING (order_id)
JOIN (SELECT customer_id, min(row_pos) AS customer_key FROM customers_raw GROUP BY ALL) USING (customer_id)
JOIN (SELECT product_id, min(row_pos) AS product_key FROM products_raw GROUP BY ALL) USING (product_id)
