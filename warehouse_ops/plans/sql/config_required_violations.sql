-- NULL counts of the declared not-null columns (DuckDB).
SELECT 'area' AS column_name, count(*) FILTER (WHERE area IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'nombre_report' AS column_name, count(*) FILTER (WHERE nombre_report IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'nombre' AS column_name, count(*) FILTER (WHERE nombre IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'periodicidad' AS column_name, count(*) FILTER (WHERE periodicidad IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'duracion' AS column_name, count(*) FILTER (WHERE duracion IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'forzarexe' AS column_name, count(*) FILTER (WHERE forzarexe IS NULL) AS null_count FROM report_config UNION ALL
SELECT 'tipojoin' AS column_name, count(*) FILTER (WHERE tipojoin IS NULL) AS null_count FROM report_config
