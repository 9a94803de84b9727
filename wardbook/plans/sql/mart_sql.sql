SELECT
    hospital_state AS state,
    sum(total_admissions) AS admissions,
    (SELECT sum(total_write_off_estimate) FROM mart_cost_analysis c WHERE c.state = hospital_state)
        AS write_off,
    (SELECT count(*) FROM mart_patient_summary WHERE patient_state = hospital_state) AS patients
FROM mart_readmission_analysis
WHERE hospital_state IS NOT NULL
GROUP BY hospital_state
ORDER BY 2 DESC, 1
LIMIT 5
