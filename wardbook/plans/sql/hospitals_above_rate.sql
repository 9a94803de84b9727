SELECT
    hospital_id, hospital_name,
    sum(m.total_admissions) AS total_admissions,
    sum(m.readmissions) AS readmissions,
    round(10000 * sum(m.readmissions) / sum(m.total_admissions)) / 100 AS readmission_rate_pct
FROM mart_readmission_analysis m
WHERE hospital_state = 'MA' AND admit_year = 2022
GROUP BY ALL
HAVING 5 * sum(m.readmissions) > sum(m.total_admissions)
