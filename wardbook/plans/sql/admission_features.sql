WITH terms AS (
    SELECT
        e.*,
        (SELECT count(*) FROM diagnoses d WHERE d.admission_id = e.admission_id)
            AS comorbidity_count,
        coalesce(n.number, 0) AS prior_admission_count,
        list_contains(['Snf', 'Rehab', 'Home Health'], discharge_disposition) IS TRUE
            AS complex_discharge
    FROM enriched_admissions e
    LEFT JOIN stay_numbers n ON n.patient_id = e.patient_id AND n.admit_date = e.admit_date
), points AS (
    SELECT
        *,
        4 * comorbidity_count + 3 * prior_admission_count + 1.5 * los_days
            + if(had_icu_stay, 10, 0) + if(medicare_eligible, 8, 0) AS core
    FROM terms
)
SELECT
    * EXCLUDE (core),
    least(core + if(long_stay_flag, 5, 0) + if(complex_discharge, 6, 0), 100)
        AS readmission_risk_score,
    if(core < 20, 'Low', if(core < 50, 'Medium', 'High')) AS risk_tier
FROM points
