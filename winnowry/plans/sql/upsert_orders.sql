WITH initial AS (
    SELECT fields[1] AS id, arg_min(fields, row_pos) AS before FROM raw_rows WHERE feed = 'orders' GROUP BY ALL
),
changes AS (
    SELECT fields[1] AS id, last(fields ORDER BY arrived_at, file_name, record_no) AS after
    FROM parsed_records WHERE feed = 'orders' AND sound GROUP BY ALL
),
merged AS (SELECT *, coalesce(after, before) AS fields FROM initial FULL JOIN changes USING (id) WHERE id IS NOT NULL)
SELECT id AS order_id, fields[2] AS customer_id, fields[3] AS purchased_at, fields[4] AS delivered_at,
       CASE WHEN before IS NULL THEN 'inserted' WHEN fields IS DISTINCT FROM before THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
