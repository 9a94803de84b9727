SELECT one.hospital_id AS sender, other.hospital_id AS receiver, count(*) AS transfers
FROM clean_admissions one
JOIN clean_admissions other
    ON other.patient_id = one.patient_id AND other.admit_date = one.discharge_date
WHERE sender != receiver
    AND sender IN (SELECT hospital_id FROM hospitals)
    AND receiver IN (SELECT hospital_id FROM hospitals)
GROUP BY ALL
