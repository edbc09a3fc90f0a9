WITH files AS (
    SELECT file_name, min(arrived_at) AS arrival,
           list([feed, record_text] ORDER BY record_no) FILTER (record_no > 0) AS content
    FROM landing_records GROUP BY file_name
)
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrival, file_name) AS original_file,
       len(content) AS records
FROM files WHERE content IS NOT NULL QUALIFY file_name <> original_file
