WITH stored_cells(table_name, column_name, value) AS (
    SELECT 'hospitals', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hospitals)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'patients', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'admissions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'diagnoses', * FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnoses)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'medicare_costs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM medicare_costs)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
), cells AS (
    SELECT * FROM stored_cells LEFT JOIN key_columns USING (column_name)
), judged(table_name, column_name, test, fails) AS (
    SELECT table_name, column_name, 'not_null', value IS NULL
    FROM cells
    WHERE keyed_table = table_name
        OR column_name IN ('hospital_name', 'admit_date', 'icd_code')
        OR (table_name = 'hospitals' AND column_name = 'state')
    UNION ALL
    SELECT table_name, column_name, 'max_length', length(value) > width
    FROM cells JOIN column_widths USING (column_name)
    UNION ALL
    SELECT 'patients', 'age', 'accepted_range', age NOT BETWEEN 0 AND 120 FROM patients
    UNION ALL
    SELECT 'patients', 'gender', 'accepted_values', gender NOT IN ('M', 'F', 'U') FROM patients
    UNION ALL
    SELECT c.table_name, c.column_name, 'references', c.value IS NOT NULL AND k.value IS NULL
    FROM cells c
    LEFT JOIN cells k
        ON k.table_name = c.keyed_table AND k.column_name = c.column_name AND k.value = c.value
    WHERE c.keyed_table != c.table_name
)
SELECT table_name, column_name, test, count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM judged
GROUP BY table_name, column_name, test
