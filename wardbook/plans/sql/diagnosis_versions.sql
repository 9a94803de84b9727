-- Each stored row, which has no line_id, and each delivered line with its types.
SELECT * FROM diagnoses
UNION ALL BY NAME
SELECT
    table_name, line_id, batch_date, well_formed, load_time AS loaded_at,
    cell.diagnosis_id, cell.admission_id, cell.icd_code, cell.icd_description, cell.diagnosis_type,
    cell.diagnosis_rank::INTEGER AS diagnosis_rank
FROM readable_lines
WHERE table_name = 'diagnoses'
