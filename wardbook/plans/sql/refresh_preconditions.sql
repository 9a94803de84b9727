-- The load stage of the daily refresh and, if that passes, the gate.
WITH loads AS (
    SELECT
        table_name,
        coalesce(sum(rows_loaded), 0) AS rows_loaded,
        coalesce(arg_max(status, batch_date), 'loaded') = 'loaded' AS up_to_date,
        coalesce(max(table_rows), row_count) AS size,
        min_rows
    FROM row_count_gate LEFT JOIN load_all_sources USING (table_name)
    GROUP BY table_name, row_count, min_rows
)
SELECT 'load' AS stage, table_name AS item, rows_loaded AS value, up_to_date AS passed FROM loads
UNION ALL
SELECT 'gate', table_name, size, size >= min_rows
FROM loads
WHERE (SELECT bool_and(up_to_date) FROM loads)
