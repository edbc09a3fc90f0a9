WITH defaulted AS (
    SELECT * REPLACE (coalesce(status, 'OPEN') AS status, coalesce(detected_at, TIMESTAMP '2025-01-01') AS detected_at)
    FROM submitted_findings
)
SELECT issue_id, table_name, column_name, record_id, severity, status, detected_at,
       list_sort([v FOR v IN [
           if(issue_id IS NULL, 'issue_id:null', NULL), if(length(issue_id) > 10, 'issue_id:length', NULL),
           if(table_name IS NULL, 'table_name:null', NULL), if(length(table_name) > 50, 'table_name:length', NULL),
           if(column_name IS NULL, 'column_name:null', NULL), if(length(column_name) > 50, 'column_name:length', NULL),
           if(record_id IS NULL, 'record_id:null', NULL), if(length(record_id) > 100, 'record_id:length', NULL),
           if(detection_rule IS NULL, 'detection_rule:null', NULL),
           if(severity IS NULL, 'severity:null', NULL), if(length(severity) > 20, 'severity:length', NULL),
           if(severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'), 'severity:value', NULL),
           if(length(status) > 20, 'status:length', NULL),
           if(status NOT IN ('OPEN', 'RESOLVED', 'PENDING'), 'status:value', NULL),
           if(pipeline_stage IS NULL, 'pipeline_stage:null', NULL),
           if(length(pipeline_stage) > 50, 'pipeline_stage:length', NULL)
       ] IF v IS NOT NULL]) AS violations
FROM defaulted
