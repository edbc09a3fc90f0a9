SELECT orphan_id, child_table, child_column, child_record_id, missing_parent_id, status
FROM orphan_records
WHERE child_table NOT IN ('order_items_staging', 'payments_staging') OR EXISTS (
    FROM issue_log l
    WHERE l.status = 'RESOLVED' AND issue_id = 'I011' AND table_name = child_table
      AND record_id IS NOT DISTINCT FROM child_record_id
)
