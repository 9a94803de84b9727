WITH cohorts AS (
    SELECT patient_id, date_trunc('quarter', min(admit_date))::DATE AS cohort_start
    FROM clean_admissions
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
), sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT
    cohort_start,
    4 * (admit_year - year(cohort_start)) + admit_quarter - quarter(cohort_start) AS quarters_since,
    cohort_size,
    count(DISTINCT patient_id) AS active_patients,
    count(*) AS stays,
    round(10000 * active_patients / cohort_size) / 100 AS active_pct,
    sum(total_charges) AS total_charges
FROM clean_admissions JOIN cohorts USING (patient_id) JOIN sizes USING (cohort_start)
GROUP BY cohort_start, quarters_since, cohort_size
