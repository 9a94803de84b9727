SELECT
    drg_code, drg_description, year,
    round(100 * sum(avg_covered_charges) / count(avg_covered_charges)) / 100
        AS national_avg_charges,
    round(100 * sum(avg_total_payments) / count(avg_total_payments)) / 100 AS national_avg_payments,
    round(100 * sum(avg_medicare_payments) / count(avg_medicare_payments)) / 100
        AS national_avg_medicare,
    sum(total_discharges) AS national_total_discharges
FROM clean_costs
GROUP BY ALL
