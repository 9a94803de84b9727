WITH quarters AS (
    SELECT
        COLUMNS('^hospital_'), teaching_flag, admit_year, admit_quarter,
        count(*) AS total_admissions,
        sum(readmitted_30_days) AS readmissions,
        round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100
            AS readmission_rate_pct,
        round(100 * sum(los_days) / count(los_days)) / 100 AS avg_los_days,
        round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges,
        round(100 * sum(readmission_risk_score) / count(*)) / 100 AS avg_risk_score,
        count(*) FILTER (risk_tier = 'High') AS high_risk_patients,
        count(*) FILTER (risk_tier = 'Medium') AS medium_risk_patients,
        count(*) FILTER (risk_tier = 'Low') AS low_risk_patients,
        round(100 * sum(comorbidity_count) / count(*)) / 100 AS avg_comorbidities,
        sum(had_icu_stay) AS icu_admissions,
        round(10 * sum(if(had_icu_stay, icu_hours, NULL)) / sum(had_icu_stay)) / 10 AS avg_icu_hours
    FROM admission_features
    GROUP BY ALL
)
SELECT
    q.*,
    june.readmission_rate_pct AS national_avg_readmission_rate,
    round(q.readmission_rate_pct - june.readmission_rate_pct, 2) AS vs_national_avg
FROM quarters q
LEFT JOIN (SELECT * FROM monthly_totals WHERE admit_month_key LIKE '%-06') june USING (admit_year)
