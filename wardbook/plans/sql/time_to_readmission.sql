WITH watched_days AS (
    SELECT
        discharge_disposition,
        days_to_next,
        unnest(generate_series(1, least(90, coalesce(
            days_to_next, (SELECT max(admit_date) FROM clean_admissions) - discharge_date
        )))) AS day
    FROM observed_readmissions JOIN clean_admissions USING (admission_id)
), steps AS (
    SELECT
        discharge_disposition, day,
        count(*) AS at_risk,
        count(*) FILTER (days_to_next = day) AS readmissions
    FROM watched_days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - readmissions / at_risk) OVER curve AS share_readmitted
FROM steps
WHERE readmissions > 0
WINDOW curve AS (PARTITION BY discharge_disposition ORDER BY day)
