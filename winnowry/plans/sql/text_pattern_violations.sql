SELECT DISTINCT column_name, record_id, value
FROM cells
WHERE column_name IN ('customer_name', 'customer_city', 'product_name')
  AND (list_contains(string_split(value, ' '), '')
       OR regexp_matches(value, '[^A-Za-zÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç£'' 0-9"().,&-]')
       OR column_name <> 'product_name' AND regexp_matches(value, '[0-9"().,&-]'))
