WITH outcomes(table_name, outcome) AS (
    SELECT 'hospitals', NULL FROM hospitals
    UNION ALL
    SELECT 'patients', CASE
        WHEN (age BETWEEN 0 AND 120) IS NOT TRUE THEN 'invalid_age'
        WHEN (patient_id IN (SELECT patient_id FROM clean_admissions)) IS NOT TRUE
            THEN 'never_admitted'
    END FROM patients
    UNION ALL
    SELECT 'admissions', CASE
        WHEN discharge_date < admit_date THEN 'discharge_before_admit'
        WHEN (patient_id IN (SELECT patient_id FROM clean_patients)) IS NOT TRUE THEN 'no_patient'
        WHEN (hospital_id IN (SELECT hospital_id FROM hospitals)) IS NOT TRUE THEN 'no_hospital'
    END FROM admissions
    UNION ALL
    SELECT 'diagnoses', CASE
        WHEN (admission_id IN (SELECT admission_id FROM clean_admissions)) IS NOT TRUE
            THEN 'no_stay'
    END FROM diagnoses
    UNION ALL
    SELECT 'medicare_costs', CASE
        WHEN (avg_covered_charges > 0) IS NOT TRUE THEN 'no_charges'
        WHEN (hospital_id IN (SELECT hospital_id FROM hospitals)) IS NOT TRUE THEN 'no_hospital'
        WHEN drg_code IS NULL OR year IS NULL THEN 'no_benchmark'
    END FROM medicare_costs
)
SELECT table_name, coalesce(outcome, 'kept') AS outcome, count(*) AS row_count
FROM outcomes
GROUP BY ALL
