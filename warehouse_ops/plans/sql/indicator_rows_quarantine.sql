-- Status of every realization against the indicator dimension (DuckDB).
SELECT r.*,
       CASE WHEN r.ncodind IS NULL THEN 'null_indicator'
            WHEN NOT EXISTS (SELECT 1 FROM indicators i WHERE i.ncodind = r.ncodind) THEN 'unknown_indicator'
            ELSE 'ok' END AS status
FROM indicator_rows r
