WITH priced AS (
    SELECT i.row_pos, nullif(category, '') AS category, read_price AS price
    FROM repaired_items i LEFT JOIN repaired_products p ON p.product_id = i.product_id AND is_oldest
    WHERE read_price > 0
),
limits AS (
    SELECT category, (avg(price) + 2 * stddev_samp(price))::DECIMAL(28, 8) AS exact_limit FROM priced GROUP BY ALL
)
SELECT row_pos, p.category, price, try_cast(round(exact_limit, 2) AS DECIMAL(18, 4)) AS upper_limit,
       if(price > exact_limit, upper_limit, price) AS capped_price
FROM priced p JOIN limits l ON l.category IS NOT DISTINCT FROM p.category
