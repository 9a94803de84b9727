WITH RECURSIVE held AS (
    SELECT DISTINCT admission_id, icd_code FROM clean_diagnoses
    WHERE admission_id IS NOT NULL AND icd_code != ''
), total AS (SELECT count(DISTINCT admission_id) AS n FROM held),
subsets AS (
    SELECT DISTINCT admission_id, []::VARCHAR[] AS members FROM held
    UNION ALL
    SELECT admission_id, list_append(members, icd_code) AS larger
    FROM subsets JOIN held USING (admission_id)
    WHERE len(members) < 4 AND icd_code > coalesce(members[-1], '')
    QUALIFY 500 * count(*) OVER (PARTITION BY larger) >= (SELECT greatest(n, 3 * 500) FROM total)
)
SELECT
    array_to_string(members, '|') AS codes,
    len(members) AS set_size,
    count(*) AS stays,
    count(*) / (SELECT n FROM total) AS support
FROM subsets
WHERE len(members) > 1
GROUP BY members
