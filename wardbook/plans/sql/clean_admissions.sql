SELECT
    a.* EXCLUDE (loaded_at) REPLACE (
        t.titled AS admission_type,
        upper(trim(primary_diagnosis_code, ' ')) AS primary_diagnosis_code,
        d.titled AS discharge_disposition
    ),
    icu_hours > 0 AS had_icu_stay,
    los_days > 7 AS long_stay_flag,
    ['0-1 days', '2-3 days', '4-7 days', '8-14 days', '15+ days'][
        5 - len([edge FOR edge IN [1, 3, 7, 14] IF los_days <= edge])
    ] AS los_bucket,
    year(admit_date) AS admit_year,
    month(admit_date) AS admit_month,
    quarter(admit_date) AS admit_quarter,
    strftime(admit_date, '%Y-%m') AS admit_month_key,
    loaded_at
FROM admissions a
LEFT JOIN title_cased t ON t.raw = a.admission_type
LEFT JOIN title_cased d ON d.raw = a.discharge_disposition
WHERE (discharge_date < admit_date) IS NOT TRUE
