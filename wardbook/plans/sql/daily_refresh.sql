WITH hospitals AS (SELECT * EXCLUDE (in_turn) FROM loaded_hospitals WHERE in_turn),
patients AS (SELECT * EXCLUDE (in_turn) FROM loaded_patients WHERE in_turn),
admissions AS (SELECT * EXCLUDE (in_turn) FROM loaded_admissions WHERE in_turn),
diagnoses AS (SELECT * EXCLUDE (in_turn) FROM loaded_diagnoses WHERE in_turn),
medicare_costs AS (SELECT * EXCLUDE (in_turn) FROM loaded_costs WHERE in_turn),
later_stages AS (
    SELECT 'build', model, row_count, true FROM ({rebuild_marts}) WHERE layer = 'analytics'
    UNION ALL
    SELECT 'test', concat_ws('.', table_name, column_name, test), failures, passed
    FROM ({mart_quality_report})
)
SELECT * FROM refresh_preconditions
UNION ALL
SELECT * FROM later_stages WHERE (SELECT bool_and(passed) FROM refresh_preconditions)
