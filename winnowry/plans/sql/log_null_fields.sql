SELECT feed || '_staging' AS table_name, column_name, row_pos, if(column_name LIKE '%_id', 'I016', 'I001') AS issue_id,
       record_id, 'MEDIUM' AS severity, 'OPEN' AS status
FROM cells WHERE value IS NULL
