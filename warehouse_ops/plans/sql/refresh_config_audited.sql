-- The refreshed target holds the configuration unchanged (DuckDB).
SELECT area, nombre_report, nombre, periodicidad, duracion, forzarexe, tipojoin, nborrado FROM report_config
