WITH scoped AS (
    SELECT *, CASE WHEN status <> 'OPEN' THEN NULL
                   WHEN (issue_id, table_name, column_name) = ('I006', 'order_items_staging', 'price')
                       THEN ' - Price set to null.'
                   WHEN (issue_id, table_name) = ('I009', 'orders_staging') THEN ' - Dates set to null.' END AS suffix
    FROM issue_log
)
SELECT issue_log_id, issue_id, status, resolved_at, analyst_note FROM scoped WHERE suffix IS NULL
UNION ALL SELECT issue_log_id, issue_id, 'RESOLVED', TIMESTAMP '2025-01-01', concat(analyst_note, suffix)
FROM scoped WHERE suffix IS NOT NULL
