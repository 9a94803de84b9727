SELECT
    patient_id, age, age_group, gender, race, insurance_type, total_admissions, total_readmissions,
    personal_readmission_rate_pct, avg_los, total_lifetime_charges, avg_risk_score, high_utiliser
FROM mart_patient_summary
WHERE contains(lower(insurance_type), 'va') AND high_utiliser AND total_admissions >= 1
ORDER BY avg_risk_score DESC, patient_id
LIMIT 100
