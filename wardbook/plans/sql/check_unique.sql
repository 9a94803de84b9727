SELECT
    table_name, batch_date, key_value,
    count(*) AS line_count,
    count(DISTINCT contents) AS versions,
    max(line_id) AS last_line_id
FROM (
    SELECT
        table_name, batch_date, line_id,
        any_value(value) FILTER (keyed_table = table_name) AS key_value,
        list(value ORDER BY column_name) AS contents
    FROM feed_cells
    GROUP BY ALL
)
WHERE key_value != ''
GROUP BY ALL
HAVING count(*) > 1
