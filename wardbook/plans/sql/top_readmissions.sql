SELECT * EXCLUDE (
    hospital_size, teaching_flag, admit_quarter, medium_risk_patients, low_risk_patients,
    avg_comorbidities, avg_icu_hours, national_avg_readmission_rate
)
FROM mart_readmission_analysis
WHERE hospital_state = 'MA'
    AND contains(lower(hospital_type), 'acute')
    AND readmission_rate_pct >= 0
ORDER BY readmission_rate_pct DESC, hospital_id, admit_year, admit_quarter
LIMIT 100
