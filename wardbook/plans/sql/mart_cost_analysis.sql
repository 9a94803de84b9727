SELECT
    c.* EXCLUDE (cost_id, loaded_at),
    h.* EXCLUDE (hospital_id, city, bed_count, loaded_at),
    COLUMNS('^national_avg'),
    avg_covered_charges - benchmark AS charge_vs_national,
    round(1000000 * charge_vs_national / (100 * benchmark)) / 100 AS charge_pct_vs_national,
    if(
        4 * abs(charge_vs_national) > benchmark,
        if(charge_vs_national > 0, 'High Cost Outlier', 'Low Cost Outlier'),
        'Within Benchmark'
    ) AS cost_efficiency_flag,
    cost_payment_gap AS write_off_per_discharge,
    cost_payment_gap::DECIMAL(26, 2) * total_discharges AS total_write_off_estimate
FROM clean_costs c
LEFT JOIN clean_hospitals h ON h.hospital_id = c.hospital_id
LEFT JOIN (SELECT *, national_avg_charges::DECIMAL(26, 2) AS benchmark FROM drg_benchmarks) b
    ON b.drg_code = c.drg_code AND b.year = c.year
