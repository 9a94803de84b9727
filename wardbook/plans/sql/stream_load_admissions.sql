SELECT DISTINCT ON (admission_id)
    * EXCLUDE (table_name, line_id, batch_date, well_formed, loaded_at), line_id AS source_line_id
FROM admission_versions ANTI JOIN unstored_links USING (table_name, line_id)
WHERE well_formed IS NOT FALSE
ORDER BY batch_date DESC, line_id DESC
