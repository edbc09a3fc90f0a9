WITH decided AS (
    SELECT *, status = 'OPEN' AND (
               parent_table = 'products_staging' AND child_table = 'order_items_staging'
               OR parent_table = 'customers_staging' AND child_table = 'orders_staging'
               OR parent_table = 'orders_staging' AND child_table IN ('order_items_staging', 'payments_staging')
                  AND (child_record_id IN (FROM removed_orders)) IS NOT TRUE
           ) AS changed
    FROM orphan_records
)
SELECT orphan_id, child_table, child_record_id, if(changed, 'RESOLVED', status) AS status, changed FROM decided
