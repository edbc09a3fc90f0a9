WITH forms AS (
    SELECT DISTINCT value,
           nullif(translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS form
    FROM cells WHERE column_name LIKE '%_id'
),
parents AS (SELECT parent, value AS parent_id, form FROM parent_ids JOIN forms USING (value))
SELECT feed || '_raw' AS child_table, column_name AS child_column, row_pos, value AS given_id, count(*) AS candidates,
       if(count(*) = 1, min(parent_id), NULL) AS repaired_id
FROM orphan_cells JOIN forms USING (value) JOIN parents USING (parent, form) GROUP BY ALL
