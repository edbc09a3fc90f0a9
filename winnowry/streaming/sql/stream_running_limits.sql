SELECT DISTINCT loaded_at::DATE AS load_day, count(*) OVER (PARTITION BY loaded_at::DATE) AS day_values,
       count(*) OVER so_far AS values_so_far, avg(read_value) OVER so_far AS mean_so_far,
       avg(read_value) OVER so_far + 2 * stddev_samp(read_value) OVER so_far AS upper_limit
FROM repaired_payments WHERE read_value > 0 WINDOW so_far AS (ORDER BY loaded_at::DATE)
