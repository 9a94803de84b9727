SELECT
    age_group, gender, race, insurance_type,
    count(*) AS patients,
    round(100 * sum(total_admissions) / count(*)) / 100 AS avg_admissions,
    round(avg(round(100 * personal_readmission_rate_pct))) / 100 AS avg_readmission_rate,
    round(avg(round(100 * avg_risk_score))) / 100 AS avg_risk_score,
    sum(high_utiliser) AS high_utilisers
FROM mart_patient_summary
GROUP BY ALL
ORDER BY 5 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
