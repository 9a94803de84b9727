-- The table that each id column is the key of.
WITH keys(column_name, keyed_table) AS (VALUES
    ('hospital_id', 'hospitals'), ('patient_id', 'patients'), ('admission_id', 'admissions'),
    ('diagnosis_id', 'diagnoses'), ('cost_id', 'medicare_costs')
)
SELECT * FROM keys
