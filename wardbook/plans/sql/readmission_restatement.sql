SELECT
    coalesce(b.hospital_id, a.hospital_id) AS hospital_id,
    coalesce(b.admit_year, a.admit_year) AS admit_year,
    coalesce(b.admit_quarter, a.admit_quarter) AS admit_quarter,
    if(b.admit_year IS NULL, 'added', if(a.admit_year IS NULL, 'removed', 'restated')) AS change,
    b.total_admissions AS admissions_before, a.total_admissions AS admissions_after,
    b.readmission_rate_pct AS rate_before, a.readmission_rate_pct AS rate_after,
    b.avg_risk_score AS risk_before, a.avg_risk_score AS risk_after
FROM mart_readmission_analysis b
FULL JOIN loaded_readmission_mart a
    ON a.hospital_id IS NOT DISTINCT FROM b.hospital_id
    AND a.admit_year = b.admit_year
    AND a.admit_quarter = b.admit_quarter
WHERE (admissions_before, rate_before, risk_before)
    IS DISTINCT FROM (admissions_after, rate_after, risk_after)
