WITH compared AS (
    SELECT *, first(fields) OVER (PARTITION BY feed, key_fields ORDER BY row_pos) AS survivor
    FROM raw_rows WHERE feed IN ('products', 'orders', 'order_items')
)
SELECT feed || '_raw' AS table_name, min(row_pos) AS row_pos, count(*) - 1 AS removed,
       count(*) FILTER (fields IS DISTINCT FROM survivor) AS conflicting
FROM compared GROUP BY feed, key_fields
