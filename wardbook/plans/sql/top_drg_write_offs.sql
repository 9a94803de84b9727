SELECT
    drg_code,
    sum(total_write_off_estimate) AS total_write_off,
    row_number() OVER (ORDER BY total_write_off DESC, drg_code) AS position
FROM mart_cost_analysis
WHERE drg_code IS NOT NULL
GROUP BY drg_code
ORDER BY position
LIMIT 5
