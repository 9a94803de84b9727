SELECT
    * EXCLUDE (loaded_at),
    round(avg_medicare_payments::DECIMAL(30, 2) * 1000000 / (avg_covered_charges * 100)) / 10000
        AS medicare_payment_ratio,
    avg_covered_charges - avg_total_payments AS cost_payment_gap,
    ['Low Volume', 'Mid Volume', 'High Volume'][
        3 - len([edge FOR edge IN [50, 200] IF total_discharges < edge])
    ] AS volume_tier,
    loaded_at
FROM medicare_costs
WHERE avg_covered_charges > 0
