WITH kept AS (
    SELECT 'price' AS column_name, row_pos FROM repaired_items WHERE known_product AND has_good_order
    UNION ALL SELECT 'payment_value', row_pos FROM repaired_payments WHERE has_good_order AND has_good_item
),
staged AS (
    SELECT column_name, unnest(['raw', 'nulled', 'capped']) AS stage, unnest([amount, usable, capped]) AS v
    FROM judged_amounts WHERE column_name <> 'freight_value'
    UNION ALL SELECT column_name, 'purged', capped FROM judged_amounts JOIN kept USING (column_name, row_pos)
)
SELECT column_name, stage, count(*) AS row_count, count(v) AS value_count, sum(v)::DECIMAL(28, 4) AS total,
       max(v) AS maximum, avg(v) AS mean, stddev_samp(v) AS stddev
FROM staged GROUP BY ALL
