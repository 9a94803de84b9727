SELECT
    a.admission_id, a.hospital_id,
    count(d.diagnosis_id) AS comorbidity_count,
    max(d.loaded_at) AS last_coded_at
FROM admissions a
LEFT JOIN diagnoses d
    ON d.admission_id = a.admission_id
    AND d.loaded_at BETWEEN a.loaded_at - INTERVAL 720 HOURS AND a.loaded_at + INTERVAL 720 HOURS
WHERE a.loaded_at IS NOT NULL
GROUP BY ALL
