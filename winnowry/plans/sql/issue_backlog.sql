SELECT issue_id, table_name, issue_type, count(*) AS findings, count(DISTINCT record_id) AS records,
       count(*) FILTER (status = 'OPEN') AS open_findings, count(*) FILTER (status = 'RESOLVED') AS resolved_findings,
       min(detected_at) FILTER (status = 'OPEN') AS oldest_open_at,
       avg(epoch(resolved_at - detected_at) / 3600) FILTER (status = 'RESOLVED' AND resolved_at >= detected_at)
           AS mean_hours_to_resolve
FROM issue_log LEFT JOIN issue_reference ON issue_code = issue_id GROUP BY ALL
