WITH settled AS (
    SELECT * FROM issue_log ANTI JOIN removed_orders USING (record_id)
    WHERE issue_id = 'I011' AND table_name IN ('order_items_staging', 'payments_staging') AND status = 'OPEN'
)
SELECT issue_log_id, record_id, status, resolved_at, analyst_note FROM issue_log ANTI JOIN settled USING (issue_log_id)
UNION ALL SELECT issue_log_id, record_id, 'RESOLVED', TIMESTAMP '2025-01-01', concat(analyst_note, ' - Orphan removed.')
FROM settled
