WITH copies AS (
    SELECT order_id, read_value FROM repaired_payments WHERE read_value > 0
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_type, read_value) > 1
),
suspects AS (SELECT order_id, count(*) AS repeats, sum(read_value)::DECIMAL(28, 4) AS surplus FROM copies GROUP BY ALL)
SELECT order_id, repeats, surplus, due, paid,
       CASE WHEN b.verdict = 'balanced' THEN 'instalments'
            WHEN b.verdict = 'overpaid' AND abs(paid - surplus - due) <= 0.01 THEN 'doubled'
            ELSE 'unclear' END AS verdict
FROM suspects JOIN balances b USING (order_id)
