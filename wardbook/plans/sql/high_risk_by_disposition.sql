SELECT
    discharge_disposition,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT admission_id) AS stays
FROM admission_features
WHERE risk_tier = 'High' AND discharge_disposition IN ('Snf', 'Home')
GROUP BY ALL
