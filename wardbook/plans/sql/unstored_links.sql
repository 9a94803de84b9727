-- Cells that name a hospital, patient or stay that isn't stored, with the days that deliver it.
WITH stored(keyed_table, value) AS (
    SELECT 'hospitals', hospital_id FROM hospitals
    UNION ALL SELECT 'patients', patient_id FROM patients
    UNION ALL SELECT 'admissions', admission_id FROM admissions
), delivered AS (
    SELECT keyed_table, value, list(DISTINCT batch_date) AS days
    FROM feed_cells
    WHERE keyed_table = table_name
    GROUP BY ALL
)
SELECT c.*, coalesce([day FOR day IN days IF day <= batch_date], []) AS delivered_on
FROM feed_cells c
ANTI JOIN stored USING (keyed_table, value)
LEFT JOIN delivered USING (keyed_table, value)
WHERE keyed_table != table_name AND value != ''
