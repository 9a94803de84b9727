WITH clinical AS (
    SELECT
        hospital_id, admit_year AS year,
        sum(m.total_admissions) AS total_admissions,
        round(10000 * sum(readmissions) / sum(m.total_admissions)) / 100 AS readmission_rate_pct,
        round(10000 * sum(high_risk_patients) / sum(m.total_admissions)) / 100 AS high_risk_pct
    FROM mart_readmission_analysis m
    GROUP BY ALL
), financial AS (
    SELECT
        hospital_id, year,
        count(*) AS cost_rows,
        round(10000 * sum(cost_efficiency_flag = 'High Cost Outlier') / count(*)) / 100
            AS high_cost_pct,
        sum(total_write_off_estimate) AS total_write_off
    FROM mart_cost_analysis
    GROUP BY ALL
)
SELECT * FROM clinical FULL JOIN financial USING (hospital_id, year)
WHERE hospital_id IS NOT NULL AND year IS NOT NULL
