WITH files AS (
    SELECT file_name,
           count(*) FILTER (record_no = 0
               AND regexp_replace(record_text, '^\x{FEFF}', '') = array_to_string(names, ','))
               > 0 AS header_ok
    FROM landing_records LEFT JOIN feeds USING (feed) GROUP BY file_name
)
SELECT file_name, count(record_no) AS records, count(*) FILTER (NOT well_quoted) AS bad_quoting,
       count(*) FILTER (well_quoted AND NOT sound) AS wrong_field_count, count(*) FILTER (sound) AS loaded, header_ok
FROM files LEFT JOIN parsed_records USING (file_name) GROUP BY ALL
