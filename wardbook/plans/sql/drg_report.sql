SELECT
    drg_code, drg_description, year,
    count(DISTINCT hospital_id) AS hospitals_reporting,
    round(100 * sum(avg_covered_charges) / count(*)) / 100 AS national_avg_charges,
    round(100 * sum(avg_medicare_payments) / count(avg_medicare_payments)) / 100
        AS national_avg_medicare,
    round(avg(round(10000 * medicare_payment_ratio))) / 10000 AS avg_payment_ratio,
    sum(total_discharges) AS total_discharges
FROM mart_cost_analysis
GROUP BY ALL
ORDER BY 8 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
