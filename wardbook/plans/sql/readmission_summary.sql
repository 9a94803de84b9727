SELECT
    admit_year,
    count(DISTINCT hospital_id) AS hospitals,
    sum(total_admissions) AS total_admissions,
    sum(readmissions) AS total_readmissions,
    round(avg(round(100 * readmission_rate_pct))) / 100 AS avg_readmission_rate,
    min(readmission_rate_pct) AS min_rate,
    max(readmission_rate_pct) AS max_rate,
    round(avg(round(100 * avg_charges))) / 100 AS avg_charges_per_admission
FROM mart_readmission_analysis
GROUP BY ALL
ORDER BY ALL
