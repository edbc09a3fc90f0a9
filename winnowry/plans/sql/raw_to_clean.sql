SELECT order_id, customer_id, purchased_at, delivered_at, true AS is_valid_for_analysis, item_count,
       coalesce(payment_count, 0) AS payment_count, price_total, freight_total, payment_total
FROM final_orders
JOIN (
    SELECT order_id, count(*) AS item_count, sum(price)::DECIMAL(28, 4) AS price_total,
           sum(freight_value)::DECIMAL(28, 4) AS freight_total
    FROM final_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payment_count, sum(payment_value)::DECIMAL(28, 4) AS payment_total
    FROM repaired_payments GROUP BY ALL
) USING (order_id)
