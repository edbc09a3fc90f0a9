WITH RECURSIVE counted AS (
    SELECT column_name, folded AS spelling, count(*) AS row_count
    FROM text_cells WHERE column_name IN ('customer_city', 'category') AND folded <> '' GROUP BY ALL
),
links AS (
    SELECT column_name, a.spelling AS member, b.spelling AS neighbour FROM counted a JOIN counted b USING (column_name)
    WHERE least(length(a.spelling), length(b.spelling)) >= 5 AND levenshtein(a.spelling, b.spelling) = 1
),
reached AS (
    SELECT column_name, spelling, spelling AS member FROM counted
    UNION SELECT column_name, spelling, neighbour FROM reached JOIN links USING (column_name, member)
)
SELECT c.column_name, c.spelling, c.row_count, first(member ORDER BY m.row_count DESC, member) AS canonical,
       count(*) AS cluster_size
FROM counted c JOIN reached USING (column_name, spelling)
JOIN counted m ON m.column_name = c.column_name AND m.spelling = member
GROUP BY ALL
