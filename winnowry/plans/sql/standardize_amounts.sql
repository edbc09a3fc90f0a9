SELECT feed || '_raw' AS table_name, row_pos, column_name, value,
       try_cast(CASE WHEN regexp_full_match(value, ' *(R?\$ *)?[+-]?(\d+|\d{1,3}(\.\d{3})+),\d\d? *')
                         THEN replace(regexp_replace(value, '[R$. ]', '', 'g'), ',', '.')
                     WHEN regexp_full_match(value, ' *(R?\$ *)?[+-]?\d{1,3}(,\d{3})+\.\d\d? *')
                         THEN regexp_replace(value, '[R$, ]', '', 'g')
                     WHEN regexp_full_match(value, ' *R?\$ *[+-]?\d+(\.\d\d?)? *')
                         THEN regexp_replace(value, '[R$ ]', '', 'g') END AS DECIMAL(18, 4)) AS standard_amount
FROM amount_cells WHERE value IS NOT NULL AND amount IS NULL
