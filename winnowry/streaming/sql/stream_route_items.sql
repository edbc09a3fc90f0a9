SELECT row_pos, order_id, product_id, price, freight_value,
       CASE WHEN NOT known_product THEN 'unknown_product' WHEN NOT known_order THEN 'unknown_order'
            ELSE 'accepted' END AS route
FROM repaired_items
