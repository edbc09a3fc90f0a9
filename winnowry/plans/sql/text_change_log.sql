SELECT column_name, row_pos, value AS old_value, normalized AS new_value,
       len(regexp_extract_all(value, '[\p{L}\p{Nd}]')) > len(regexp_extract_all(kept, '[\p{L}\p{Nd}]')) AS lossy
FROM text_cells WHERE value <> normalized
