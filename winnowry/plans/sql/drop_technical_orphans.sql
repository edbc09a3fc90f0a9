SELECT feed || '_raw' AS child_table, row_pos, fields[1] AS order_id, NOT known_order AS spared
FROM raw_rows JOIN order_links USING (feed, row_pos)
WHERE feed <> 'orders' AND (known_order OR fields[1] IN (FROM removed_orders))
