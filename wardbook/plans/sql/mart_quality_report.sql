WITH results(table_name, column_name, test, failures) AS (
    SELECT 'mart_readmission_analysis', 'hospital_id', 'not_null', count(*)
    FROM mart_readmission_analysis WHERE hospital_id IS NULL
    UNION ALL SELECT 'mart_readmission_analysis', 'readmission_rate_pct', 'not_null', count(*)
    FROM mart_readmission_analysis WHERE readmission_rate_pct IS NULL
    UNION ALL SELECT 'mart_readmission_analysis', 'readmission_rate_pct', 'accepted_range', count(*)
    FROM mart_readmission_analysis WHERE readmission_rate_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'mart_cost_analysis', 'hospital_id', 'not_null', count(*)
    FROM mart_cost_analysis WHERE hospital_id IS NULL
    UNION ALL SELECT 'mart_cost_analysis', 'drg_code', 'not_null', count(*)
    FROM mart_cost_analysis WHERE drg_code IS NULL
    UNION ALL SELECT 'mart_patient_summary', 'patient_id', 'unique', count(patient_id)
    FROM (SELECT patient_id FROM mart_patient_summary GROUP BY patient_id HAVING count(*) > 1)
    UNION ALL SELECT 'mart_patient_summary', 'patient_id', 'not_null', count(*)
    FROM mart_patient_summary WHERE patient_id IS NULL
    UNION ALL SELECT 'mart_patient_summary', 'total_admissions', 'accepted_range', count(*)
    FROM mart_patient_summary WHERE total_admissions < 1
)
SELECT *, failures = 0 AS passed FROM results
