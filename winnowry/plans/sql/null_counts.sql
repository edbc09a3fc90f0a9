SELECT feed || '_raw' AS table_name, column_name, count(row_pos) AS row_count,
       count(row_pos) - count(value) AS null_count
FROM text_columns LEFT JOIN cells USING (feed, column_name) GROUP BY ALL
