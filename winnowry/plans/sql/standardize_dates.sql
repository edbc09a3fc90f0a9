WITH laid_out AS (
    SELECT *, trim(value, E' \t\r\n') AS bare, regexp_extract_all(bare, '\d+') AS n,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') THEN 'dashed'
                WHEN regexp_full_match(bare, '\d{4}/\d\d?/\d\d?') THEN 'slashed'
                WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(bare, '\d{8}') THEN 'compact'
                WHEN regexp_matches(bare, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d') THEN 'with_time'
                ELSE 'unknown' END AS layout,
           CASE layout WHEN 'unknown' THEN NULL WHEN 'compact' THEN [bare[1:4], bare[5:6], bare[7:8]]
                WHEN 'day_first' THEN list_reverse(n) ELSE n[1:3] END AS parts,
           try_cast(array_to_string(parts, '-') AS DATE) AS named_day
    FROM date_cells WHERE NOT shaped
)
SELECT row_pos, column_name, value, layout,
       if(named_day BETWEEN '2000-01-01' AND '2025-01-01', named_day, NULL) AS standard_date
FROM laid_out
