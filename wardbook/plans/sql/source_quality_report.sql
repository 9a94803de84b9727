WITH tested(table_name, column_name, is_key, value) AS (
    SELECT 'hospitals', 'hospital_id', true, hospital_id FROM hospitals
    UNION ALL SELECT 'patients', 'patient_id', true, patient_id FROM patients
    UNION ALL SELECT 'admissions', 'admission_id', true, admission_id FROM admissions
    UNION ALL SELECT 'diagnoses', 'diagnosis_id', true, diagnosis_id FROM diagnoses
    UNION ALL SELECT 'medicare_costs', 'cost_id', true, cost_id FROM medicare_costs
    UNION ALL SELECT 'hospitals', 'state', false, state FROM hospitals
    UNION ALL SELECT 'admissions', 'patient_id', false, patient_id FROM admissions
    UNION ALL SELECT 'admissions', 'admit_date', false, admit_date::VARCHAR FROM admissions
), occurrences AS (SELECT *, count(*) AS times FROM tested GROUP BY ALL),
results AS (
    SELECT table_name, column_name, 'not_null' AS test, sum(if(value IS NULL, times, 0)) AS failures
    FROM occurrences GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(value) FILTER (times > 1)
    FROM occurrences WHERE is_key GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
