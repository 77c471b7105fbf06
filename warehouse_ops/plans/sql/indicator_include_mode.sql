-- Whether each seen indicator has operation type I (DuckDB).
SELECT DISTINCT r.ncodind,
       CASE WHEN EXISTS (SELECT 1 FROM indicators i WHERE i.ncodind = r.ncodind AND i.tipo_operacion = 'I')
            THEN 1 ELSE 0 END AS v_Operacion_I
FROM indicator_rows r WHERE r.ncodind IS NOT NULL
