SELECT
    o.hospital_id,
    count(*) AS stays,
    count(*) - count(o.readmitted_30_days) AS unlabelled,
    count(*) FILTER (o.readmitted_30_days AND observed_30_days) AS both_true,
    count(*) FILTER (o.readmitted_30_days > observed_30_days) AS reported_only,
    count(*) FILTER (o.readmitted_30_days < observed_30_days) AS observed_only,
    count(*) FILTER (NOT (o.readmitted_30_days OR observed_30_days)) AS both_false,
    round(10000 * (both_true + both_false) / nullif(stays - unlabelled, 0)) / 100 AS agreement_pct
FROM observed_readmissions o JOIN clean_admissions USING (admission_id)
WHERE discharge_date + 30 <= (SELECT max(admit_date) FROM clean_admissions)
GROUP BY o.hospital_id
