SELECT
    own.hospital_id,
    count(*) AS readmissions,
    count(*) FILTER (later.hospital_id = own.hospital_id) AS same_hospital,
    count(*) FILTER (later.hospital_id != own.hospital_id) AS other_hospital,
    round(10000 * other_hospital / nullif(same_hospital + other_hospital, 0)) / 100 AS leakage_pct
FROM observed_readmissions own
JOIN admissions later ON later.admission_id = own.next_admission_id
WHERE days_to_next <= 30 AND own.hospital_id IS NOT NULL
GROUP BY own.hospital_id
