SELECT
    hospital_id, hospital_name, state, drg_code, drg_description, year, total_discharges,
    avg_covered_charges, avg_medicare_payments, medicare_payment_ratio, cost_payment_gap,
    charge_vs_national, cost_efficiency_flag, total_write_off_estimate
FROM mart_cost_analysis
WHERE year = 2022 AND contains(lower(cost_efficiency_flag), 'outlier')
ORDER BY 14 DESC, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13
LIMIT 100
