-- Latest arrived version of each realization (DuckDB).
SELECT * FROM indicator_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
