WITH benchmarks AS (
    SELECT drg_code, year, round(100 * sum(avg_covered_charges) / count(*))::BIGINT AS cents
    FROM clean_costs
    GROUP BY ALL
)
SELECT
    line_id, cost_id, hospital_id, drg_code, year, avg_covered_charges,
    cents / 100 AS national_avg_charges,
    if(100 * avg_covered_charges > cents, 'High Cost Outlier', 'Low Cost Outlier')
        AS cost_efficiency_flag
FROM cost_versions JOIN benchmarks USING (drg_code, year)
WHERE well_formed AND avg_covered_charges > 0 AND 4 * abs(100 * avg_covered_charges - cents) > cents
