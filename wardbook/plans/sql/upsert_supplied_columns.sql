WITH refused AS (
    SELECT batch_date FROM ill_formed_cells
    WHERE table_name = 'admissions' AND column_name IN (
        'admission_id', 'admit_date', 'discharge_date', 'los_days', 'discharge_disposition',
        'total_charges'
    )
), supplied AS (
    SELECT
        admission_id, admit_date, discharge_date, los_days, discharge_disposition, total_charges,
        first(loaded_at) OVER history AS loaded_at
    FROM admission_versions ANTI JOIN refused USING (batch_date)
    WINDOW history AS (PARTITION BY admission_id ORDER BY batch_date NULLS FIRST, line_id)
    QUALIFY lead(line_id) OVER history IS NULL
)
SELECT
    supplied.*, patient_id, hospital_id, admission_type,
    primary_diagnosis_code, primary_diagnosis_desc,
    if(kept.admission_id IS NULL, false, readmitted_30_days) AS readmitted_30_days,
    if(kept.admission_id IS NULL, 0, icu_hours) AS icu_hours
FROM supplied LEFT JOIN admissions kept ON kept.admission_id = supplied.admission_id
