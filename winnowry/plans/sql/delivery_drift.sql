WITH observed AS (
    SELECT feed, file_name, unnest(names) AS column_name, unnest(fields) AS value FROM parsed_records WHERE sound
    UNION ALL SELECT feed, NULL, column_name, value FROM cells
),
counted AS (
    SELECT feed, file_name, column_name, count(*) AS n,
           [count(*) FILTER (value IS NULL), count(*) FILTER (trim(value, ' ') = ''),
            count(*) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d')),
            count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?'))] AS known
    FROM observed GROUP BY ALL
),
classes AS (SELECT *, list_append(known, n - list_sum(known)) AS counts FROM counted)
SELECT f.file_name, column_name, f.n AS records,
       list_sum([abs(f.counts[i] * r.n - r.counts[i] * f.n) FOR i IN [1, 2, 3, 4, 5]]) / (2 * f.n * r.n) AS distance,
       f.n >= 20 AND distance > 0.2 AS drifted
FROM classes f JOIN classes r USING (feed, column_name) WHERE f.file_name IS NOT NULL AND r.file_name IS NULL
