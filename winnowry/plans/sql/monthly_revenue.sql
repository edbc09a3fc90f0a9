SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(*) AS item_count, sum(price)::DECIMAL(28, 4) AS revenue,
       sum(price) / count(DISTINCT order_id) FILTER (price IS NOT NULL) AS average_ticket
FROM final_orders JOIN final_items USING (order_id) GROUP BY ALL
