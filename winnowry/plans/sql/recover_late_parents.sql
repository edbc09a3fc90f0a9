SELECT orphan_id, child_table, child_record_id, missing_parent_id, status, loaded_at AS parent_loaded_at,
       loaded_at > detected_at AS came_late
FROM orphan_records JOIN parent_ids ON parent || '_staging' = parent_table AND value = missing_parent_id
WHERE parent IN ('customers', 'products', 'orders')
