-- Codes both included and excluded for an indicator, with the realization rows carrying them (DuckDB).
WITH v AS (
    SELECT DISTINCT ncodind, ncodnivel, flag FROM indicator_rules
    WHERE ncodind IS NOT NULL AND ncodnivel IS NOT NULL AND flag IN ('I', 'E')
), c AS (
    SELECT ncodind, ncodnivel FROM v GROUP BY ncodind, ncodnivel HAVING count(DISTINCT flag) = 2
)
SELECT c.ncodind, c.ncodnivel,
       (SELECT count(*) FROM indicator_rows x
        WHERE x.ncodind = c.ncodind
          AND c.ncodnivel IN (x.ncodnivel1, x.ncodnivel2, x.ncodnivel3, x.ncodnivel4, x.ncodnivel5)) AS affected_rows
FROM c
