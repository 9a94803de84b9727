SELECT table_name, line_id, column_name, batch_date
FROM feed_cells
WHERE value = '' AND (
    keyed_table = table_name
    OR column_name IN ('hospital_name', 'admit_date', 'icd_code')
    OR (table_name = 'hospitals' AND column_name = 'state')
)
