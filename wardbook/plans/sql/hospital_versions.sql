-- Each stored row, which has no line_id, and each delivered line with its types.
SELECT * FROM hospitals
UNION ALL BY NAME
SELECT
    table_name, line_id, batch_date, well_formed, load_time AS loaded_at,
    cell.hospital_id, cell.hospital_name, cell.state, cell.city, cell.hospital_type,
    cell.bed_count::INTEGER AS bed_count,
    (lower(cell.teaching_flag) SIMILAR TO '[\s\v\x85\pZ]*(true|1|yes)[\s\v\x85\pZ]*') IS TRUE
        AS teaching_flag
FROM readable_lines
WHERE table_name = 'hospitals'
