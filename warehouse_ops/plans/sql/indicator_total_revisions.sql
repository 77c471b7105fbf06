-- Monthly totals rebuilt from scratch at every month end, and what changed since the one before (DuckDB).
WITH rules AS (SELECT DISTINCT ncodind, ncodnivel, flag FROM indicator_rules),
versions AS (
    SELECT DISTINCT r.row_id, r.loaded_at, r.ncodind, CAST(date_trunc('month', r.fecha) AS DATE) AS month, r.nvalor,
           NOT EXISTS (SELECT 1 FROM rules x WHERE x.ncodind = r.ncodind AND x.flag = 'E'
                       AND x.ncodnivel IN (r.ncodnivel1, r.ncodnivel2, r.ncodnivel3, r.ncodnivel4, r.ncodnivel5))
           AND (EXISTS (SELECT 1 FROM rules x WHERE x.ncodind = r.ncodind AND x.flag = 'I'
                        AND x.ncodnivel IN (r.ncodnivel1, r.ncodnivel2, r.ncodnivel3, r.ncodnivel4, r.ncodnivel5))
                OR NOT EXISTS (SELECT 1 FROM indicators i WHERE i.ncodind = r.ncodind AND i.tipo_operacion = 'I')) AS included
    FROM indicator_rows r),
ends AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS n
    FROM (SELECT DISTINCT last_day(CAST(loaded_at AS DATE)) AS as_of FROM indicator_rows)),
held AS (
    SELECT * FROM (
        SELECT n, v.* FROM ends JOIN versions v ON CAST(v.loaded_at AS DATE) <= as_of
        QUALIFY row_number() OVER (PARTITION BY n, row_id ORDER BY loaded_at DESC) = 1)
    WHERE included),
moves AS (
    SELECT n, ncodind, month, row_id FROM (
        (SELECT n, ncodind, month, row_id, loaded_at FROM held EXCEPT SELECT n + 1, ncodind, month, row_id, loaded_at FROM held)
        UNION ALL
        (SELECT n + 1, ncodind, month, row_id, loaded_at FROM held EXCEPT SELECT n, ncodind, month, row_id, loaded_at FROM held))),
changes AS (SELECT n, ncodind, month, count(DISTINCT row_id) AS changes FROM moves GROUP BY ALL),
totals AS (
    SELECT n, ncodind, month, count(*) AS realizations, count(nvalor) AS valued,
           CAST(sum(CAST(nvalor AS DECIMAL(28, 10))) AS DOUBLE) AS total_value
    FROM held GROUP BY ALL)
SELECT c.ncodind, c.month, e.as_of, c.changes, coalesce(t.realizations, 0) AS realizations, coalesce(t.valued, 0) AS valued, t.total_value
FROM changes c JOIN ends e USING (n)
LEFT JOIN totals t ON t.n = c.n AND t.month = c.month AND t.ncodind IS NOT DISTINCT FROM c.ncodind
