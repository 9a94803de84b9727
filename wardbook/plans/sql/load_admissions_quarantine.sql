SELECT
    * EXCLUDE (table_name, line_id, batch_date, well_formed, loaded_at),
    first(loaded_at) OVER history AS loaded_at,
    line_id AS source_line_id
FROM admission_versions ANTI JOIN check_foreign_keys USING (table_name, line_id)
WHERE well_formed IS NOT FALSE
WINDOW history AS (PARTITION BY admission_id ORDER BY batch_date NULLS FIRST, line_id)
QUALIFY lead(line_id) OVER history IS NULL
