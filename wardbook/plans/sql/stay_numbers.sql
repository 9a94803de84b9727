-- Each stay's number in its patient's history, counted from 0.
SELECT
    admission_id, patient_id, admit_date,
    if(patient_id IS NULL, 0, row_number() OVER history - 1) AS number
FROM enriched_admissions
WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
