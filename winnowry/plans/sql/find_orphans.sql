SELECT feed || '_raw' AS child_table, column_name AS child_column, row_pos, record_id AS order_id, value AS missing_id
FROM orphan_cells
