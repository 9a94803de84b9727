WITH sizes(table_name, row_count, min_rows) AS (
    SELECT 'hospitals', count(*), 10 FROM hospitals
    UNION ALL SELECT 'patients', count(*), 100 FROM patients
    UNION ALL SELECT 'admissions', count(*), 500 FROM admissions
    UNION ALL SELECT 'diagnoses', count(*), 500 FROM diagnoses
    UNION ALL SELECT 'medicare_costs', count(*), 10 FROM medicare_costs
)
SELECT *, row_count >= min_rows AS passed FROM sizes
