-- Latest load per dataset with the previous count and the change (DuckDB).
WITH d AS (SELECT DISTINCT dataset, row_count, logged_at FROM run_log),
t AS (SELECT dataset, logged_at, max(row_count) AS c FROM d GROUP BY dataset, logged_at),
r AS (SELECT dataset, logged_at, c, row_number() OVER (PARTITION BY dataset ORDER BY logged_at DESC) AS k FROM t)
SELECT l.dataset, (SELECT count(*) FROM d WHERE d.dataset = l.dataset) AS runs,
       l.logged_at AS last_logged_at, l.c AS last_count, p.c AS prev_count, l.c - p.c AS delta
FROM r l LEFT JOIN r p ON p.dataset = l.dataset AND p.k = 2
WHERE l.k = 1
