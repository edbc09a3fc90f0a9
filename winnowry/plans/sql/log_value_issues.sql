SELECT 'I002' AS issue_id, 'customers_staging' AS table_name, 'customer_id' AS column_name, customer_id AS record_id,
       customer_id AS detected_value, 'HIGH' AS severity, 'RESOLVED' AS status
FROM customers_raw GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT if(column_name = 'price', 'I006', 'I014'), feed || '_staging', column_name, record_id, value,
       'CRITICAL', 'RESOLVED'
FROM judged_amounts WHERE column_name <> 'freight_value' AND value IS NOT NULL AND usable IS NULL
UNION ALL SELECT 'I007', feed || '_staging', column_name, record_id, value, 'MEDIUM', 'RESOLVED'
FROM judged_amounts WHERE outlying
UNION ALL SELECT date_issue, 'orders_staging', 'purchased_at / delivered_at', order_id, date_texts,
       if(date_issue = 'I009', 'MEDIUM', 'HIGH'), 'RESOLVED'
FROM repaired_orders WHERE date_issue IS NOT NULL
