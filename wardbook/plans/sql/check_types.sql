SELECT
    table_name, line_id, column_name, batch_date,
    CASE
        WHEN width IS NOT NULL THEN if(length(value) > width, 'too_long', NULL)
        WHEN column_name IN ('teaching_flag', 'readmitted_30_days') THEN NULL
        WHEN column_name LIKE '%_date' THEN if(
            value SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(value AS DATE) >= '0001-01-01',
            NULL,
            'malformed'
        )
        WHEN NOT regexp_matches(value, '\d') THEN 'malformed'
        WHEN regexp_matches(column_name, '_(charges|payments)$') THEN CASE
            WHEN value NOT SIMILAR TO ' *[+-]?\d*\.?\d* *' THEN 'malformed'
            WHEN try_cast(value AS DECIMAL(14, 2)) IS NULL THEN 'overflow'
            WHEN column_name = 'total_charges' AND try_cast(value AS DECIMAL(12, 2)) IS NULL
                THEN 'overflow'
        END
        WHEN value NOT SIMILAR TO ' *[+-]?\d+ *' THEN 'malformed'
        WHEN try_cast(value AS INTEGER) IS NULL THEN 'overflow'
    END AS problem,
    value
FROM feed_cells
LEFT JOIN column_widths USING (column_name)
WHERE value != '' AND problem IS NOT NULL
