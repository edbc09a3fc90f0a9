WITH flags AS (
    SELECT row_pos, count(*) FILTER (trim(value, ' ') = '') > 0 AS is_blank,
           count(*) FILTER (regexp_matches(value, '[^0-9-]')) > 0 AS has_bad_characters,
           count(*) FILTER (regexp_matches(value, 'T|\d{4}-\d\d-\d\d \d\d:\d\d')) > 0 AS has_time,
           count(*) FILTER (shaped AND value <> '0000-00-00') = 2 AND count(real_day) < 2 AS is_impossible
    FROM date_cells GROUP BY row_pos
)
SELECT row_pos, order_id, purchased_at, delivered_at, is_blank, has_bad_characters, has_time, is_impossible
FROM orders_raw JOIN flags USING (row_pos) WHERE is_blank OR has_bad_characters OR has_time OR is_impossible
