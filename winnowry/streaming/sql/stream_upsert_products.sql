WITH versions AS (
    SELECT arg_min(fields, row_pos) AS fields FROM raw_rows WHERE feed = 'products' GROUP BY key_fields
    UNION ALL BY NAME SELECT fields, arrived_at, file_name, record_no FROM parsed_records
    WHERE feed = 'products' AND sound
)
SELECT fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category, file_name AS source_file
FROM versions WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY arrived_at DESC NULLS LAST, file_name DESC, record_no DESC) = 1
