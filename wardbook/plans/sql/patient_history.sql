WITH winners AS (
    SELECT *, (age, gender, race, insurance_type, zip_code, state) AS attributes
    FROM patient_versions
    ANTI JOIN (SELECT * FROM refused_batches WHERE NOT in_turn) USING (table_name, batch_date)
    QUALIFY row_number() OVER (PARTITION BY patient_id, batch_date ORDER BY line_id DESC) = 1
), changed AS (
    SELECT * FROM winners
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY patient_id ORDER BY batch_date NULLS FIRST)
)
SELECT
    patient_id, (row_number() OVER history)::INTEGER AS version,
    batch_date AS valid_from, lead(batch_date) OVER history AS valid_to,
    age, gender, race, insurance_type, zip_code, state
FROM changed
WINDOW history AS (PARTITION BY patient_id ORDER BY batch_date NULLS FIRST)
