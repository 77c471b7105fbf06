-- Latest realizations that one rule alone decides, from the lists of codes that match (DuckDB).
WITH rules AS (SELECT DISTINCT ncodind, ncodnivel, flag FROM indicator_rules
               WHERE ncodind IS NOT NULL AND ncodnivel IS NOT NULL AND flag IN ('I', 'E')),
latest AS (SELECT * FROM indicator_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
matched AS (
    SELECT r.row_id, r.ncodind, r.nvalor,
           coalesce(list(DISTINCT x.ncodnivel) FILTER (x.flag = 'E'), []) AS excluding,
           coalesce(list(DISTINCT x.ncodnivel) FILTER (x.flag = 'I'), []) AS including
    FROM latest r JOIN rules x ON x.ncodind = r.ncodind
         AND x.ncodnivel IN (r.ncodnivel1, r.ncodnivel2, r.ncodnivel3, r.ncodnivel4, r.ncodnivel5)
    GROUP BY ALL),
listed AS (SELECT m.*, EXISTS (SELECT 1 FROM indicators i WHERE i.ncodind = m.ncodind AND i.tipo_operacion = 'I') AS allow_list FROM matched m),
decided AS (
    SELECT ncodind, excluding[1] AS ncodnivel, 'E' AS flag, nvalor FROM listed
    WHERE len(excluding) = 1 AND (len(including) > 0 OR NOT allow_list)
    UNION ALL
    SELECT ncodind, including[1], 'I', nvalor FROM listed WHERE len(excluding) = 0 AND len(including) = 1 AND allow_list)
SELECT r.ncodind, r.ncodnivel, r.flag, count(d.flag) AS realizations, sum(d.nvalor) AS total_value
FROM rules r LEFT JOIN decided d USING (ncodind, ncodnivel, flag) GROUP BY ALL
