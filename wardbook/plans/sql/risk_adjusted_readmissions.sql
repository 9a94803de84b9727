SELECT
    hospital_id, admit_year,
    count(*) AS stays,
    sum(readmitted_30_days) AS observed,
    sum(chance) AS expected,
    observed / nullif(expected, 0) AS observed_to_expected
FROM (
    SELECT *, avg(readmitted_30_days::INTEGER) OVER stratum AS chance
    FROM admission_features_ordered
    WHERE readmitted_30_days IS NOT NULL
    WINDOW stratum AS (PARTITION BY admit_year, age_group, risk_tier)
)
GROUP BY hospital_id, admit_year
