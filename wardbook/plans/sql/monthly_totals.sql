SELECT
    admit_month_key, admit_year,
    count(*) AS total_admissions,
    sum(readmitted_30_days) AS readmissions,
    round(10000 * readmissions / count(readmitted_30_days)) / 100 AS readmission_rate_pct,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges
FROM admission_features
GROUP BY admit_month_key, admit_year
