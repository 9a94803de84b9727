WITH hospitals AS (SELECT * EXCLUDE (in_turn) FROM loaded_hospitals WHERE in_turn),
patients AS (SELECT * EXCLUDE (in_turn) FROM loaded_patients WHERE in_turn),
admissions AS (SELECT * EXCLUDE (in_turn) FROM loaded_admissions WHERE in_turn),
diagnoses AS (SELECT * EXCLUDE (in_turn) FROM loaded_diagnoses WHERE in_turn)
SELECT * FROM ({mart_readmission_analysis})
