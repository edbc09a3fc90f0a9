SELECT column_name, value, count(*) AS occurrences FROM date_cells
WHERE NOT shaped GROUP BY ALL ORDER BY occurrences DESC
