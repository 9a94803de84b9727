WITH versions(name, key, version) AS (
    SELECT 'hospitals', hospital_id, to_json(v) FROM hospital_versions v
    UNION ALL SELECT 'patients', patient_id, to_json(v) FROM patient_versions v
    UNION ALL SELECT 'admissions', admission_id, to_json(v) FROM admission_versions v
    UNION ALL SELECT 'diagnoses', diagnosis_id, to_json(v) FROM diagnosis_versions v
    UNION ALL SELECT 'medicare_costs', cost_id, to_json(v) FROM cost_versions v
), comparable AS (
    SELECT
        name, key,
        (version->>'batch_date')::DATE AS day,
        (version->>'line_id')::BIGINT AS line,
        json_merge_patch(version, json_object(
            'table_name', NULL, 'line_id', NULL, 'batch_date', NULL, 'well_formed', NULL,
            'loaded_at', NULL
        ))::VARCHAR AS contents
    FROM versions
    WHERE (version->>'well_formed') IS DISTINCT FROM 'false'
), keys AS (
    SELECT
        name,
        any_value(contents) FILTER (line IS NULL) AS was,
        last(contents ORDER BY day, line) FILTER (line IS NOT NULL) AS sent,
        CASE
            WHEN was IS NULL THEN 'new'
            WHEN sent IS NULL THEN 'not_delivered'
            ELSE if(was = sent, 'unchanged', 'changed')
        END AS verdict
    FROM comparable
    GROUP BY name, key
)
SELECT *, (SELECT count(*) FROM keys WHERE name = table_name AND verdict = change) AS key_count
FROM (
    SELECT table_name, unnest(['new', 'changed', 'unchanged', 'not_delivered']) AS change
    FROM row_count_gate
)
