SELECT
    patient_id, total_admissions, total_lifetime_charges,
    10 * (rank() OVER (ORDER BY total_admissions DESC) - 1) < count(*) OVER () AS top_by_admissions,
    total_lifetime_charges IS NOT NULL
        AND 10 * (rank() OVER (ORDER BY total_lifetime_charges DESC) - 1)
            < count(total_lifetime_charges) OVER ()
        AS top_by_charges,
    high_utiliser
FROM mart_patient_summary
WHERE patient_id IS NOT NULL
QUALIFY top_by_admissions OR top_by_charges
