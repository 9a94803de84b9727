SELECT
    hospital_id, period_start,
    count(*) AS stays,
    count(*) FILTER (readmitted_30_days) AS readmissions,
    round(10000 * sum(readmitted_30_days) / count(readmitted_30_days)) / 100 AS readmission_rate_pct
FROM (SELECT *, admit_date - unnest(range(28))::INTEGER AS period_start FROM clean_admissions)
WHERE dayname(period_start) = 'Monday'
GROUP BY ALL
