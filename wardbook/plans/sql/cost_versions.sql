-- Each stored row, which has no line_id, and each delivered line with its types.
SELECT * FROM medicare_costs
UNION ALL BY NAME
SELECT
    table_name, line_id, batch_date, well_formed, load_time AS loaded_at,
    cell.cost_id, cell.hospital_id, cell.drg_code, cell.drg_description,
    cell.total_discharges::INTEGER AS total_discharges,
    cell.avg_covered_charges::DECIMAL(14, 2) AS avg_covered_charges,
    cell.avg_total_payments::DECIMAL(14, 2) AS avg_total_payments,
    cell.avg_medicare_payments::DECIMAL(14, 2) AS avg_medicare_payments,
    cell.year::INTEGER AS year
FROM readable_lines
WHERE table_name = 'medicare_costs'
