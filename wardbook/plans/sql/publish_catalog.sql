WITH hospitals AS (SELECT * EXCLUDE (in_turn) FROM loaded_hospitals WHERE in_turn),
patients AS (SELECT * EXCLUDE (in_turn) FROM loaded_patients WHERE in_turn),
admissions AS (SELECT * EXCLUDE (in_turn) FROM loaded_admissions WHERE in_turn),
diagnoses AS (SELECT * EXCLUDE (in_turn) FROM loaded_diagnoses WHERE in_turn),
medicare_costs AS (SELECT * EXCLUDE (in_turn) FROM loaded_costs WHERE in_turn)
SELECT
    layer || '.' || replace(replace(model, 'clean_costs', 'clean_medicare_costs'), 'clean_', 'stg_')
        AS object_name,
    stored.row_count AS rows_published,
    if(layer = 'staging', loaded.row_count, stored.row_count) AS rows_after_load,
    loaded.row_count AS rows_after_rebuild
FROM rebuild_marts stored JOIN ({rebuild_marts}) loaded USING (model, layer)
