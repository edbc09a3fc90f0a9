WITH observations AS (
    SELECT arg_min(fields, row_pos) AS fields, arg_min(loaded_at, row_pos) AS seen_at, 0 AS source,
           '' AS file_name, 0 AS record_no
    FROM raw_rows WHERE feed = 'customers' GROUP BY key_fields
    UNION ALL SELECT fields, arrived_at, 1, file_name, record_no FROM parsed_records WHERE feed = 'customers' AND sound
),
changes AS (
    SELECT observations.*, row_number() OVER history AS position
    FROM observations
    LEFT JOIN spellings n ON n.value = fields[2] AND NOT n.has_digits
    LEFT JOIN spellings c ON c.value = fields[3] AND NOT c.has_digits
    WHERE fields[1] IS NOT NULL
    WINDOW history AS (PARTITION BY fields[1] ORDER BY seen_at, source, file_name, record_no)
    QUALIFY lag([n.folded, c.folded]) OVER history IS DISTINCT FROM [n.folded, c.folded]
)
SELECT fields[1] AS customer_id, (row_number() OVER history)::INT AS version, fields[2] AS customer_name,
       fields[3] AS customer_city, seen_at AS valid_from, lead(seen_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY fields[1] ORDER BY position)
