WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY icd_code) AS holders
    FROM (
        SELECT DISTINCT admission_id, icd_code, readmitted_30_days
        FROM clean_diagnoses JOIN clean_admissions USING (admission_id)
        WHERE icd_code != ''
    )
)
SELECT
    a.icd_code AS code_a, b.icd_code AS code_b,
    count(*) AS stays,
    a.holders AS stays_a, b.holders AS stays_b,
    count(*) * (SELECT count(DISTINCT admission_id) FROM held) / (a.holders * b.holders) AS lift,
    round(10000 * sum(a.readmitted_30_days) / count(a.readmitted_30_days)) / 100
        AS readmission_rate_pct
FROM held a JOIN held b ON a.admission_id = b.admission_id AND a.icd_code < b.icd_code
GROUP BY code_a, code_b, a.holders, b.holders
HAVING count(*) >= 5
