-- Each stored row, which has no line_id, and each delivered line with its types.
SELECT * FROM patients
UNION ALL BY NAME
SELECT
    table_name, line_id, batch_date, well_formed, load_time AS loaded_at,
    cell.patient_id, cell.gender, cell.race, cell.insurance_type, cell.zip_code, cell.state,
    cell.age::INTEGER AS age
FROM readable_lines
WHERE table_name = 'patients'
