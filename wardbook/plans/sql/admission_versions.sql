-- Each stored row, which has no line_id, and each delivered line with its types.
SELECT * FROM admissions
UNION ALL BY NAME
SELECT
    table_name, line_id, batch_date, well_formed, load_time AS loaded_at,
    cell.admission_id, cell.patient_id, cell.hospital_id, cell.admission_type,
    cell.primary_diagnosis_code, cell.primary_diagnosis_desc, cell.discharge_disposition,
    cell.admit_date::DATE AS admit_date,
    cell.discharge_date::DATE AS discharge_date,
    cell.los_days::INTEGER AS los_days,
    cell.total_charges::DECIMAL(12, 2) AS total_charges,
    cell.icu_hours::INTEGER AS icu_hours,
    (lower(cell.readmitted_30_days) SIMILAR TO '[\s\v\x85\pZ]*(true|1|yes)[\s\v\x85\pZ]*') IS TRUE
        AS readmitted_30_days
FROM readable_lines
WHERE table_name = 'admissions'
