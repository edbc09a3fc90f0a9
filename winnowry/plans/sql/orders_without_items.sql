SELECT row_pos, order_id, customer_id,
       (SELECT count(*) FROM order_items_raw i WHERE i.order_id = o.order_id) AS items_lost
FROM orders_raw o ANTI JOIN good_items USING (order_id)
