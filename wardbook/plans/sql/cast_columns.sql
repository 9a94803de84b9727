SELECT v.* EXCLUDE (table_name, well_formed, loaded_at), bad_cells
FROM admission_feed f
JOIN admission_versions v ON v.line_id = f.line_id
JOIN readable_lines r ON r.line_id = f.line_id AND r.table_name = 'admissions'
