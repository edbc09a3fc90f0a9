WITH limits AS (SELECT column_name, avg(amount) + 2 * stddev_samp(amount) AS exact_limit FROM amount_cells GROUP BY ALL)
SELECT column_name, row_pos, record_id AS order_id, amount, round(exact_limit, 2)::DECIMAL(18, 4) AS upper_limit
FROM amount_cells JOIN limits USING (column_name) WHERE amount > exact_limit
