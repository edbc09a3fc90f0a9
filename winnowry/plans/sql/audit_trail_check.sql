WITH problems AS (
    SELECT issue_log_id, issue_id, unnest([
               if(issue_code IS NULL, 'unknown_code', NULL),
               if(l.severity <> c.severity, 'severity_differs', NULL),
               if(status NOT IN ('OPEN', 'RESOLVED', 'PENDING'), 'bad_status', NULL),
               if(status = 'RESOLVED' AND resolved_at IS NULL, 'resolved_without_time', NULL),
               if(status <> 'RESOLVED' AND resolved_at IS NOT NULL, 'time_without_resolved', NULL),
               if(resolved_at < detected_at, 'resolved_before_detected', NULL)
           ]) AS problem
    FROM issue_log l LEFT JOIN issue_reference c ON issue_code = issue_id
)
SELECT issue_log_id, problem, issue_id FROM problems WHERE problem IS NOT NULL
UNION ALL SELECT issue_log_id, 'not_registered', issue_id
FROM issue_log ANTI JOIN orphan_records
    ON child_table = table_name AND child_column = column_name AND child_record_id IS NOT DISTINCT FROM record_id
WHERE issue_id = 'I011'
