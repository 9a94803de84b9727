-- The table after all loads, once for tables loaded in turn and once for each loaded alone.
SELECT
    * EXCLUDE (table_name, line_id, batch_date, well_formed, loaded_at),
    first(loaded_at) OVER history AS loaded_at
FROM (SELECT *, unnest([true, false]) AS in_turn FROM admission_versions)
ANTI JOIN refused_batches USING (in_turn, table_name, batch_date)
WINDOW history AS (PARTITION BY in_turn, admission_id ORDER BY batch_date NULLS FIRST, line_id)
QUALIFY lead(line_id) OVER history IS NULL
