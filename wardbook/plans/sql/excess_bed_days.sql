SELECT
    hospital_id, admit_year,
    count(*) AS stays,
    sum(los_days) AS bed_days,
    sum(usual) / 10000 AS expected_days,
    sum(10000 * los_days::BIGINT - usual) / 10000 AS excess_days
FROM (
    SELECT *, round(10000 * sum(los_days) OVER peers / count(*) OVER peers)::BIGINT AS usual
    FROM clean_admissions
    WHERE los_days >= 0
    WINDOW peers AS (PARTITION BY primary_diagnosis_code, admit_year)
)
GROUP BY ALL
