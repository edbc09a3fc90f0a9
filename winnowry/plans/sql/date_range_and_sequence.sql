WITH future AS (
    SELECT row_pos FROM date_cells
    WHERE try_cast(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) > DATE '2025-01-01'
),
flagged AS (
    SELECT row_pos, order_id, purchased_at, delivered_at,
           coalesce(least(purchased_at, delivered_at) < '2000-01-01', false) AS too_early,
           row_pos IN (FROM future) AS in_future, coalesce(delivered_at < purchased_at, false) AS out_of_sequence
    FROM orders_raw
)
SELECT * FROM flagged WHERE too_early OR in_future OR out_of_sequence
