SELECT
    count(*) AS eligible_patients,
    count(*) FILTER (icu_visits > 0) AS icu_patients,
    round(10000 * icu_patients / nullif(eligible_patients, 0)) / 100 AS icu_share_pct
FROM mart_patient_summary
WHERE medicare_eligible
