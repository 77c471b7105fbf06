-- Declared columns of the configuration target (DuckDB).
SELECT * FROM (VALUES (1, 'AREA', 'string'), (2, 'NOMBRE_REPORT', 'string'), (3, 'NOMBRE', 'string'), (4, 'PERIODICIDAD', 'string'), (5, 'DURACION', 'string'), (6, 'FORZAREXE', 'string'), (7, 'TIPOJOIN', 'string'), (8, 'NBORRADO', 'string')) t(position, column_name, data_type)
