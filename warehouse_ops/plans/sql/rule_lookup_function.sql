-- Per-row rule and operation-type lookups (DuckDB).
SELECT r.row_id,
       (SELECT max(1) FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel1 AND x.flag = 'I') AS lvl1_include,
       (SELECT max(1) FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel1 AND x.flag = 'E') AS lvl1_exclude,
       (SELECT max(1) FROM indicators i WHERE i.ncodind = r.ncodind AND i.tipo_operacion = 'I') AS op_include
FROM indicator_rows r
