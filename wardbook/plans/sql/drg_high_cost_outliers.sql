SELECT
    hospital_id, hospital_name, state, year,
    avg_covered_charges, national_avg_charges, charge_pct_vs_national
FROM mart_cost_analysis
WHERE drg_code = '470' AND cost_efficiency_flag = 'High Cost Outlier'
