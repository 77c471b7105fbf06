-- Reports forced with exactly Yes, area renamed AREA (DuckDB).
SELECT area AS AREA, nombre_report, nombre, periodicidad, duracion, forzarexe, tipojoin, nborrado FROM report_config WHERE forzarexe = 'Yes'
