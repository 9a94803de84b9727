WITH sizes(model, layer, row_count) AS (
    SELECT 'clean_hospitals', 'staging', count(*) FROM clean_hospitals
    UNION ALL SELECT 'clean_patients', 'staging', count(*) FROM clean_patients
    UNION ALL SELECT 'clean_admissions', 'staging', count(*) FROM clean_admissions
    UNION ALL SELECT 'clean_diagnoses', 'staging', count(*) FROM clean_diagnoses
    UNION ALL SELECT 'clean_costs', 'staging', count(*) FROM clean_costs
    UNION ALL
    SELECT 'mart_readmission_analysis', 'analytics', count(*) FROM mart_readmission_analysis
    UNION ALL SELECT 'mart_cost_analysis', 'analytics', count(*) FROM mart_cost_analysis
    UNION ALL SELECT 'mart_patient_summary', 'analytics', count(*) FROM mart_patient_summary
)
SELECT *, (SELECT sum(NOT passed) FROM mart_quality_report WHERE table_name = model) AS failed_tests
FROM sizes
