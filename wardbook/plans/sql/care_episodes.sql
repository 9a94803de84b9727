WITH starts AS (
    SELECT DISTINCT patient_id, admit_date AS start_date
    FROM clean_admissions own
    WHERE NOT EXISTS (
        SELECT * FROM clean_admissions running
        WHERE running.patient_id = own.patient_id
            AND running.admit_date < own.admit_date
            AND running.discharge_date >= own.admit_date
    )
)
SELECT
    s.patient_id, start_date,
    max(coalesce(discharge_date, admit_date)) AS end_date,
    count(*) AS stays,
    count(DISTINCT hospital_id) AS hospitals,
    sum(total_charges) AS total_charges
FROM clean_admissions a
ASOF JOIN starts s ON s.patient_id = a.patient_id AND admit_date >= start_date
GROUP BY ALL
