SELECT row_pos, order_id, product_id, price, freight_value FROM repaired_items WHERE known_product AND known_order
