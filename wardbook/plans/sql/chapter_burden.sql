WITH group_sizes AS (
    SELECT age_group AS sized, count(*) AS size FROM enriched_admissions GROUP BY ALL
)
SELECT
    icd_chapter, age_group,
    count(*) AS diagnosis_rows,
    count(DISTINCT admission_id) AS stays,
    count(DISTINCT patient_id) AS patients,
    round(10000 * stays / size) / 100 AS prevalence_pct,
    round(
        10000 * count(DISTINCT admission_id) FILTER (readmitted_30_days)
        / nullif(count(DISTINCT admission_id) FILTER (readmitted_30_days IS NOT NULL), 0)
    ) / 100 AS readmission_rate_pct
FROM clean_diagnoses
JOIN enriched_admissions USING (admission_id)
JOIN group_sizes ON sized IS NOT DISTINCT FROM age_group
GROUP BY icd_chapter, age_group, size
