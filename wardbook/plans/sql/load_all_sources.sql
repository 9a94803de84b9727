WITH runs AS (
    SELECT
        batch_date,
        unnest(['hospitals', 'patients', 'admissions', 'diagnoses', 'medicare_costs'])
            AS table_name,
        unnest(range(5)) AS turn
    FROM (SELECT DISTINCT batch_date FROM feed_cells)
), judged AS (
    SELECT *, ['loaded', 'failed', 'skipped'][least(3, 1 + count(in_turn) OVER so_far)] AS status
    FROM runs LEFT JOIN (SELECT * FROM refused_batches WHERE in_turn) USING (batch_date, table_name)
    WINDOW so_far AS (PARTITION BY batch_date ORDER BY turn)
), lines(table_name, batch_date, key) AS (
    SELECT 'hospitals', batch_date, hospital_id FROM hospital_feed
    UNION ALL SELECT 'patients', batch_date, patient_id FROM patient_feed
    UNION ALL SELECT 'admissions', batch_date, admission_id FROM admission_feed
    UNION ALL SELECT 'diagnoses', batch_date, diagnosis_id FROM diagnosis_feed
    UNION ALL SELECT 'medicare_costs', batch_date, cost_id FROM cost_feed
), applied(name, day, key) AS (
    SELECT lines.* FROM lines JOIN judged USING (table_name, batch_date) WHERE status = 'loaded'
    UNION ALL SELECT 'hospitals', NULL, hospital_id FROM hospitals
    UNION ALL SELECT 'patients', NULL, patient_id FROM patients
    UNION ALL SELECT 'admissions', NULL, admission_id FROM admissions
    UNION ALL SELECT 'diagnoses', NULL, diagnosis_id FROM diagnoses
    UNION ALL SELECT 'medicare_costs', NULL, cost_id FROM medicare_costs
)
SELECT
    batch_date, table_name, status,
    count(*) FILTER (day = batch_date) AS rows_loaded,
    count(DISTINCT key) FILTER (day IS NULL OR day <= batch_date) AS table_rows
FROM judged LEFT JOIN applied ON name = table_name
GROUP BY ALL
