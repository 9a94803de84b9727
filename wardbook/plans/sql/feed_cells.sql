-- Every delivered cell once, with blanks as empty text.
WITH all_cells AS (
    SELECT 'hospitals' AS table_name, * FROM hospital_feed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id, batch_date)))
    UNION SELECT 'patients', * FROM patient_feed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id, batch_date)))
    UNION SELECT 'admissions', * FROM admission_feed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id, batch_date)))
    UNION SELECT 'diagnoses', * FROM diagnosis_feed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id, batch_date)))
    UNION SELECT 'medicare_costs', * FROM cost_feed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id, batch_date)))
)
SELECT * REPLACE (coalesce(value, '') AS value)
FROM all_cells LEFT JOIN key_columns USING (column_name)
