-- The most code points that each text column may hold.
WITH widths(width, names) AS (VALUES
    (1, ['gender']),
    (2, ['state']),
    (10, ['hospital_id', 'zip_code', 'primary_diagnosis_code', 'icd_code', 'drg_code']),
    (20, ['patient_id', 'admission_id', 'diagnosis_id', 'cost_id']),
    (30, ['admission_type', 'diagnosis_type']),
    (50, ['hospital_type', 'race', 'insurance_type', 'discharge_disposition']),
    (100, ['city']),
    (200, ['hospital_name', 'primary_diagnosis_desc', 'icd_description', 'drg_description'])
)
SELECT width, unnest(names) AS column_name FROM widths
