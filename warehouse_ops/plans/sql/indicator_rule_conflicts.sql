-- Realizations matched by both include and exclude rules (DuckDB).
WITH f AS (
    SELECT r.row_id, r.ncodind, r.ncodnivel1, r.ncodnivel2, r.ncodnivel3, r.ncodnivel4, r.ncodnivel5,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel1 AND x.flag = 'I') THEN 1 ELSE 0 END AS v_Niv1_I,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel2 AND x.flag = 'I') THEN 1 ELSE 0 END AS v_Niv2_I,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel3 AND x.flag = 'I') THEN 1 ELSE 0 END AS v_Niv3_I,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel4 AND x.flag = 'I') THEN 1 ELSE 0 END AS v_Niv4_I,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel5 AND x.flag = 'I') THEN 1 ELSE 0 END AS v_Niv5_I,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel1 AND x.flag = 'E') THEN 1 ELSE 0 END AS v_Niv1_E,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel2 AND x.flag = 'E') THEN 1 ELSE 0 END AS v_Niv2_E,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel3 AND x.flag = 'E') THEN 1 ELSE 0 END AS v_Niv3_E,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel4 AND x.flag = 'E') THEN 1 ELSE 0 END AS v_Niv4_E,
       CASE WHEN EXISTS (SELECT 1 FROM indicator_rules x WHERE x.ncodind = r.ncodind AND x.ncodnivel = r.ncodnivel5 AND x.flag = 'E') THEN 1 ELSE 0 END AS v_Niv5_E
    FROM indicator_rows r
)
SELECT DISTINCT row_id, ncodind, ncodnivel1, ncodnivel2, ncodnivel3, ncodnivel4, ncodnivel5,
       list_filter([CASE WHEN v_Niv1_I = 1 THEN 1 END, CASE WHEN v_Niv2_I = 1 THEN 2 END, CASE WHEN v_Niv3_I = 1 THEN 3 END,
                    CASE WHEN v_Niv4_I = 1 THEN 4 END, CASE WHEN v_Niv5_I = 1 THEN 5 END], lambda x: x IS NOT NULL) AS include_levels,
       list_filter([CASE WHEN v_Niv1_E = 1 THEN 1 END, CASE WHEN v_Niv2_E = 1 THEN 2 END, CASE WHEN v_Niv3_E = 1 THEN 3 END,
                    CASE WHEN v_Niv4_E = 1 THEN 4 END, CASE WHEN v_Niv5_E = 1 THEN 5 END], lambda x: x IS NOT NULL) AS exclude_levels
FROM f
WHERE v_Niv1_I + v_Niv2_I + v_Niv3_I + v_Niv4_I + v_Niv5_I >= 1
  AND v_Niv1_E + v_Niv2_E + v_Niv3_E + v_Niv4_E + v_Niv5_E >= 1
