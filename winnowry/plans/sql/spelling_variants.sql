WITH counted AS (
    SELECT column_name, value, count(*) AS n,
           [if(regexp_full_match(c, '\p{Latin}'), strip_accents(c), c)
            FOR c IN regexp_extract_all(value, '[^\x{300}-\x{36F}]')] AS letters
    FROM cells WHERE column_name IN ('customer_city', 'category') GROUP BY column_name, value
)
SELECT column_name, lower(array_to_string(letters, '')) AS folded,
       coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS variants, sum(n)::BIGINT AS row_count
FROM counted GROUP BY ALL ORDER BY row_count DESC
