SELECT
    grouping(hospital_state) = 0 AS by_state,
    grouping(age_group) = 0 AS by_age,
    grouping(admit_year) = 0 AS by_year,
    hospital_state, age_group, admit_year,
    count(*) AS stays,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (readmitted_30_days) AS readmissions,
    round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100
        AS readmission_rate_pct,
    sum(total_charges) AS total_charges
FROM enriched_admissions
GROUP BY CUBE (hospital_state, age_group, admit_year)
HAVING count(*) > 0
