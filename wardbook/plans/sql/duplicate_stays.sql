SELECT
    patient_id, admit_date,
    count(*) AS stays,
    count(*) FILTER (registration = 1) AS distinct_stays,
    coalesce(sum(total_charges) FILTER (registration > 1), 0) AS duplicate_charges,
    min(admission_id) AS first_admission_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, admit_date, hospital_id, discharge_date, primary_diagnosis_code
        ORDER BY admission_id
    ) AS registration
    FROM clean_admissions
)
WHERE patient_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
