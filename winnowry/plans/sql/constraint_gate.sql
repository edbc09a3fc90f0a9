WITH verdicts(constraint_name, key_fields, broken) AS (
    SELECT 'pk_' || feed, key_fields,
           list_count(key_fields) < len(key_fields) OR count(*) OVER (PARTITION BY feed, key_fields) > 1
    FROM raw_rows WHERE feed <> 'payments'
    UNION ALL SELECT 'fk_' || feed || '_order', [fields[1]], fields[1] IS NOT NULL AND NOT known_order
    FROM raw_rows JOIN order_links USING (feed, row_pos) WHERE feed <> 'orders'
),
counted AS (
    SELECT constraint_name, count(*) AS checked_rows, count(*) FILTER (broken) AS violating_rows,
           count(DISTINCT key_fields) FILTER (broken) AS violating_keys
    FROM verdicts GROUP BY ALL
)
SELECT *, violating_rows = 0 AS passed, sum(violating_rows) OVER () = 0 AS published FROM counted
