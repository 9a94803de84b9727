SELECT
    hospital_id,
    strftime(admit_date, '%Y-%m') AS admit_month_key,
    count(*) AS stays,
    count(*) FILTER (readmitted_30_days) AS readmissions,
    round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100 AS readmission_rate_pct
FROM (
    SELECT DISTINCT ON (admission_id) * FROM admission_versions
    WHERE admission_id IS NOT NULL AND admit_date IS NOT NULL
    ORDER BY batch_date DESC, line_id DESC
)
GROUP BY ALL
