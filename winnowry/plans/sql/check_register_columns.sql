WITH entries AS (
    SELECT 'orphan_records' AS source_table, orphan_id AS source_id, * FROM orphan_records
    UNION ALL BY NAME
    SELECT feed || '_raw' AS source_table, row_pos AS source_id, column_name AS child_column,
           record_id AS child_record_id, value AS missing_parent_id
    FROM orphan_cells
)
SELECT source_table, source_id, child_column, child_record_id, missing_parent_id,
       list_sort([v FOR v IN [
           if(child_record_id IS NULL, 'child_record_id:null', NULL),
           if(missing_parent_id IS NULL, 'missing_parent_id:null', NULL),
           if(length(child_record_id) > 100, 'child_record_id:length', NULL),
           if(length(missing_parent_id) > 100, 'missing_parent_id:length', NULL),
           if(length(parent_table) > 50, 'parent_table:length', NULL),
           if(length(parent_column) > 50, 'parent_column:length', NULL),
           if(length(child_table) > 50, 'child_table:length', NULL),
           if(length(child_column) > 50, 'child_column:length', NULL),
           if(length(pipeline_stage) > 50, 'pipeline_stage:length', NULL),
           if(length(status) > 20, 'status:length', NULL),
           if(status NOT IN ('OPEN', 'RESOLVED'), 'status:value', NULL)
       ] IF v IS NOT NULL]) AS violations
FROM entries
