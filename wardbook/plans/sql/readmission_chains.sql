WITH RECURSIVE predecessors AS (
    SELECT DISTINCT ON (own.admission_id)
        own.admission_id, own.patient_id, earlier.admission_id AS previous_admission_id
    FROM clean_admissions own
    LEFT JOIN clean_admissions earlier
        ON earlier.patient_id = own.patient_id
        AND own.admit_date - earlier.discharge_date BETWEEN 1 AND 30
    WHERE own.patient_id IS NOT NULL
    ORDER BY earlier.discharge_date DESC, earlier.admission_id
), chains AS (
    SELECT *, admission_id AS index_admission_id, 0 AS depth
    FROM predecessors
    WHERE previous_admission_id IS NULL
    UNION ALL
    SELECT p.*, index_admission_id, depth + 1
    FROM predecessors p JOIN chains ON chains.admission_id = p.previous_admission_id
)
SELECT * FROM chains
