WITH verdicts(rule_name, broken) AS (
    SELECT 'order_customer', (o_custkey IN (SELECT c_custkey FROM customer)) IS NOT TRUE FROM orders
    UNION ALL SELECT 'order_has_lines', o_orderkey NOT IN (SELECT l_orderkey FROM lineitem) FROM orders
    UNION ALL SELECT 'order_date', (o_orderdate::DATE BETWEEN '2000-01-01' AND '2025-01-01') IS NOT TRUE FROM orders
    UNION ALL SELECT 'line_key', l_partkey IS NULL OR count(*) OVER (PARTITION BY l_orderkey, l_partkey) > 1
    FROM lineitem
    UNION ALL SELECT 'line_order', l_orderkey NOT IN (SELECT o_orderkey FROM orders) FROM lineitem
    UNION ALL SELECT 'line_part', (l_partkey IN (SELECT p_partkey FROM part)) IS NOT TRUE FROM lineitem
    UNION ALL SELECT 'line_price', l_extendedprice <= 0 FROM lineitem
    UNION ALL SELECT 'line_sequence', l_shipdate < o_orderdate FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    UNION ALL SELECT 'event_outlier',
           NOT isnan(value) AND value > (SELECT avg(value) + 2 * stddev_samp(value) FROM events WHERE isfinite(value))
    FROM events
)
SELECT rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows FROM verdicts GROUP BY ALL
