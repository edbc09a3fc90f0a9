WITH decided AS (
    SELECT *, status = 'OPEN' AND EXISTS (
               FROM issue_log l
               WHERE l.status = 'RESOLVED' AND table_name = child_table AND record_id IS NOT DISTINCT
               FROM child_record_id
           ) AS changed
    FROM orphan_records
)
SELECT orphan_id, child_table, child_record_id, if(changed, 'RESOLVED', status) AS status, changed FROM decided
