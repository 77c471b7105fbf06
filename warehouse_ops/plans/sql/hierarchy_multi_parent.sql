-- Hierarchy codes under two or more parents (DuckDB).
WITH l AS (
    SELECT DISTINCT level, code, parent FROM (
        SELECT 2 AS level, ncodnivel2 AS code, ncodnivel1 AS parent FROM indicator_rows
        UNION ALL SELECT 3, ncodnivel3, ncodnivel2 FROM indicator_rows
        UNION ALL SELECT 4, ncodnivel4, ncodnivel3 FROM indicator_rows
        UNION ALL SELECT 5, ncodnivel5, ncodnivel4 FROM indicator_rows
    ) x WHERE code IS NOT NULL AND parent IS NOT NULL
)
SELECT CAST(level AS INTEGER) AS level, code, count(*) AS parents, list_sort(list(parent)) AS parent_codes
FROM l GROUP BY level, code HAVING count(*) >= 2
