SELECT feed || '_raw' AS table_name, fields[1] AS key_value, count(*) AS occurrences,
       count(DISTINCT fields) AS versions,
       min(row_pos) AS first_row_pos
FROM raw_rows WHERE len(key_fields) = 1 GROUP BY ALL HAVING count(*) > 1
