WITH judged AS (
    SELECT loaded_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
           (trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> '') IS NOT TRUE AS no_id,
           (read_price > 0) IS NOT TRUE AS no_price, (read_freight >= 0) IS NOT TRUE AS no_freight
    FROM repaired_items
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (no_id) AS missing_id,
       count(*) FILTER (no_price) AS bad_price,
       count(*) FILTER (no_freight) AS bad_freight, avg((no_id OR no_price OR no_freight)::INT) AS defect_rate
FROM judged GROUP BY ALL
