-- Realization rows matched by each distinct valid rule at any level (DuckDB).
SELECT r.ncodind, r.ncodnivel, r.flag,
       (SELECT count(*) FROM indicator_rows x
        WHERE x.ncodind = r.ncodind
          AND r.ncodnivel IN (x.ncodnivel1, x.ncodnivel2, x.ncodnivel3, x.ncodnivel4, x.ncodnivel5)) AS matched_rows
FROM (SELECT DISTINCT ncodind, ncodnivel, flag FROM indicator_rules
      WHERE ncodind IS NOT NULL AND ncodnivel IS NOT NULL AND flag IN ('I', 'E')) r
