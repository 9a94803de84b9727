WITH nation AS (
    SELECT
        admit_year,
        round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100
            AS national_rate_pct
    FROM enriched_admissions
    GROUP BY ALL
), quarters AS (
    SELECT
        hospital_id, admit_year, admit_quarter, hospital_state,
        count(*) AS labelled_stays,
        sum(readmitted_30_days) AS readmissions,
        round(10000 * sum(readmitted_30_days) / count(*)) / 100 AS readmission_rate_pct
    FROM enriched_admissions
    WHERE hospital_id IS NOT NULL AND readmitted_30_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(readmission_rate_pct - national_rate_pct, 2) AS vs_national,
    rank() OVER (
        PARTITION BY hospital_state, admit_year, admit_quarter ORDER BY readmission_rate_pct DESC
    ) AS state_rank
FROM quarters JOIN nation USING (admit_year)
