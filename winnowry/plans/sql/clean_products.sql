SELECT row_pos, product_id, product_name, category FROM repaired_products
