WITH RECURSIVE people AS (
    SELECT customer_id, row_pos, lower(customer_name) AS name, lower(customer_city) AS city
    FROM repaired_customers WHERE is_oldest AND customer_id IS NOT NULL
),
links AS (
    SELECT a.row_pos AS member, b.row_pos AS neighbour FROM people a JOIN people b USING (city)
    WHERE city <> '' AND a.row_pos <> b.row_pos AND least(length(a.name), length(b.name)) >= 8
      AND CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN levenshtein(a.name, b.name) <= 1 END
),
reached AS (
    SELECT customer_id, row_pos AS member FROM people
    UNION SELECT customer_id, neighbour FROM reached JOIN links USING (member)
)
SELECT r.customer_id, arg_min(p.customer_id, member) AS master_id, count(*) AS linked_ids
FROM reached r JOIN people p ON p.row_pos = member GROUP BY ALL
