WITH good AS (SELECT product_id, read_price FROM repaired_items WHERE read_price > 0),
medians AS (SELECT product_id, list(read_price ORDER BY read_price)[(count(*) + 1) // 2] AS own FROM good GROUP BY ALL),
filled AS (
    SELECT *, coalesce(own, (SELECT list(read_price ORDER BY read_price)[(count(*) + 1) // 2]
        FROM good)) AS filled_price
    FROM repaired_items LEFT JOIN medians USING (product_id) WHERE price IS NULL
)
SELECT row_pos, order_id, product_id, filled_price,
       CASE WHEN own IS NOT NULL THEN 'product' WHEN filled_price IS NOT NULL THEN 'overall' END AS basis
FROM filled
