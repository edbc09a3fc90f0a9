SELECT feed || '_raw' AS table_name, column_name, count(row_pos) AS row_count,
       count(row_pos) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM text_columns LEFT JOIN cells USING (feed, column_name) GROUP BY ALL
