SELECT DISTINCT ON (patient_id)
    *, if(stays_so_far < 5, 'charges', if(charges_so_far < 100000, 'stays', 'both')) AS reason
FROM (
    SELECT
        patient_id, admission_id, admit_date,
        count(*) OVER so_far AS stays_so_far,
        sum(coalesce(total_charges, 0)) OVER so_far AS charges_so_far
    FROM clean_admissions
    WINDOW so_far AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
)
WHERE patient_id IS NOT NULL AND (stays_so_far >= 5 OR charges_so_far >= 100000)
ORDER BY stays_so_far
