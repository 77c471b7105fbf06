-- Report codes on several rows with copies and versions (DuckDB).
SELECT nombre_report, count(*) AS copies,
       count(DISTINCT (area, nombre_report, nombre, periodicidad, duracion, forzarexe, tipojoin, nborrado)) AS versions
FROM report_config GROUP BY nombre_report HAVING count(*) >= 2
