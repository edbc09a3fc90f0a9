SELECT row_pos, order_id,
       CASE WHEN freight_value = read_freight THEN 'logged_only' WHEN outlying_freight THEN 'both'
            ELSE 'capped_only' END AS verdict,
       price, read_freight AS old_freight, freight_value AS new_freight
FROM repaired_items WHERE outlying_freight OR freight_value <> read_freight
