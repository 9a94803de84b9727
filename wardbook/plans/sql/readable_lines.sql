-- Every line once, with a map of its filled cells that can be converted.
SELECT
    table_name, line_id, batch_date,
    batch_date + TIME '06:00' AS load_time,
    map_from_entries(list((column_name, if(unreadable, NULL, nullif(c.value, ''))))) AS cell,
    count(*) FILTER (unreadable) AS bad_cells,
    count(ill.line_id) = 0 AS well_formed
FROM feed_cells c
LEFT JOIN (SELECT *, problem != 'too_long' AS unreadable FROM check_types)
    USING (table_name, line_id, batch_date, column_name)
LEFT JOIN ill_formed_cells ill USING (table_name, line_id, batch_date, column_name)
GROUP BY table_name, line_id, batch_date
