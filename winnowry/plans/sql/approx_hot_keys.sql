SELECT feed || '_raw' AS table_name, column_name, value, count(*) AS count_estimate,
       (sum(count(*)) OVER (PARTITION BY feed, column_name))::BIGINT AS non_null
FROM cells JOIN relations USING (feed, column_name) WHERE value IS NOT NULL
GROUP BY feed, column_name, value QUALIFY count_estimate * 200 >= non_null
