SELECT feed || '_raw' AS child_table, row_pos, fields[1] AS order_id, if(known_order, 'induced', 'technical') AS kind
FROM raw_rows JOIN order_links USING (feed, row_pos) WHERE feed <> 'orders' AND NOT has_good_order
