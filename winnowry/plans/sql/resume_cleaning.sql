WITH prices AS (SELECT * FROM judged_amounts WHERE column_name = 'price')
SELECT 1 AS stage, 'I006' AS issue_id, count(value) - count(usable) AS findings, 0::BIGINT AS open_findings,
       count(*) AS rows_after, sum(usable)::DECIMAL(28, 4) AS price_total_after
FROM prices
UNION ALL SELECT 2, 'I007', count(*) FILTER (outlying), 0, count(*), sum(capped)::DECIMAL(28, 4) FROM prices
UNION ALL SELECT 3, 'I011', count(*) FILTER (NOT known_product), 0, count(*) FILTER (known_product),
       (sum(price) FILTER (known_product))::DECIMAL(28, 4)
FROM repaired_items
