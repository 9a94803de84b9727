SELECT DISTINCT ON (own.admission_id)
    own.admission_id, own.patient_id, own.hospital_id, own.readmitted_30_days,
    later.admission_id AS next_admission_id,
    later.admit_date - own.discharge_date AS days_to_next,
    (days_to_next <= 30) IS TRUE AS observed_30_days
FROM clean_admissions own
LEFT JOIN clean_admissions later
    ON later.patient_id = own.patient_id AND later.admit_date > own.discharge_date
WHERE own.patient_id IS NOT NULL AND own.discharge_date IS NOT NULL
ORDER BY later.admit_date, later.admission_id
