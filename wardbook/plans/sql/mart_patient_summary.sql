WITH favourites AS (
    SELECT DISTINCT ON (patient_id) patient_id AS whose, primary_diagnosis_code AS code
    FROM admission_features
    WHERE primary_diagnosis_code IS NOT NULL
    GROUP BY patient_id, primary_diagnosis_code
    ORDER BY count(*) DESC, code
), lifetimes AS (
    SELECT
        COLUMNS('^(patient_|age|gender|race|insurance|medicare)'),
        count(*) AS total_admissions,
        min(admit_date) AS first_admission_date,
        max(admit_date) AS last_admission_date,
        date_diff('day', min(admit_date), max(admit_date)) AS days_in_system,
        sum(readmitted_30_days) AS total_readmissions,
        round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100
            AS personal_readmission_rate_pct,
        round(100 * sum(los_days) / count(los_days)) / 100 AS avg_los,
        sum(los_days) AS total_inpatient_days,
        round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charge_per_visit,
        sum(total_charges) AS total_lifetime_charges,
        sum(had_icu_stay) AS icu_visits,
        sum(icu_hours) AS total_icu_hours,
        round(100 * sum(comorbidity_count) / count(*)) / 100 AS avg_comorbidity_count,
        max(comorbidity_count) AS max_comorbidity_count,
        round(100 * sum(readmission_risk_score) / count(*)) / 100 AS avg_risk_score,
        max(readmission_risk_score) AS peak_risk_score
    FROM admission_features
    GROUP BY ALL
)
SELECT
    lifetimes.*,
    code AS most_common_diagnosis,
    total_admissions >= 5 OR total_lifetime_charges >= 100000 AS high_utiliser
FROM lifetimes
LEFT JOIN favourites ON whose IS NOT DISTINCT FROM patient_id
