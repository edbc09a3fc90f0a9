WITH invalid_rows AS (
    SELECT feed, row_pos FROM amount_cells
    WHERE value IS NOT NULL AND if(column_name = 'freight_value', amount >= 0, amount > 0) IS NOT TRUE
    UNION SELECT feed, row_pos FROM date_cells WHERE value IS NOT NULL AND valid_day IS NULL
    UNION SELECT 'orders', row_pos FROM repaired_orders WHERE date_issue = 'I010'
),
judged AS (
    SELECT feed, loaded_at, len([f FOR f IN fields IF f IS NULL OR trim(f, ' ') = '']) > 0 AS is_incomplete,
           feed <> 'payments' AND row_pos > min(row_pos) OVER (PARTITION BY feed, key_fields) AS is_duplicated,
           EXISTS (FROM invalid_rows x WHERE x.feed = r.feed AND x.row_pos = r.row_pos) AS is_invalid,
           EXISTS (FROM orphan_cells x WHERE x.feed = r.feed AND x.row_pos = r.row_pos) AS is_orphaned
    FROM raw_rows r
)
SELECT feed || '_raw' AS table_name, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
       count(*) FILTER (is_incomplete) AS incomplete, count(*) FILTER (is_duplicated) AS duplicated,
       count(*) FILTER (is_invalid) AS invalid, count(*) FILTER (is_orphaned) AS orphaned,
       count(*) FILTER (NOT (is_incomplete OR is_duplicated OR is_invalid OR is_orphaned)) AS sound,
       sound / row_count AS score
FROM judged GROUP BY 1, 2
