SELECT p.row_pos, p.order_id, count(o.row_pos) > 0 AS matched, min(o.row_pos) AS order_row_pos
FROM payments_raw p LEFT JOIN orders_raw o
    ON o.order_id = p.order_id AND o.loaded_at BETWEEN p.loaded_at - INTERVAL 24 HOUR AND p.loaded_at + INTERVAL 24 HOUR
GROUP BY ALL
