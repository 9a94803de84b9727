SELECT
    teaching_flag,
    count(DISTINCT hospital_id) AS hospitals,
    sum(m.total_admissions) AS total_admissions,
    sum(m.readmissions) AS readmissions,
    round(10000 * sum(m.readmissions) / sum(m.total_admissions)) / 100 AS readmission_rate_pct
FROM mart_readmission_analysis m
GROUP BY ALL
