WITH paid AS (
    SELECT order_id, year(purchased_at)::INT AS purchase_year, payment_value,
           coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type
    FROM final_orders JOIN repaired_payments USING (order_id)
)
SELECT ['year_type', 'year', 'type', 'all'][grouping(purchase_year, payment_type) + 1] AS grain, purchase_year,
       payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::DECIMAL(28, 4) AS total
FROM paid GROUP BY CUBE (purchase_year, payment_type) HAVING count(*) > 0
