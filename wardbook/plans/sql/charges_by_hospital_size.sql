SELECT
    hospital_size,
    count(*) AS total_admissions,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges
FROM admission_features
WHERE starts_with(primary_diagnosis_code, 'I50')
GROUP BY ALL
