WITH years AS (
    SELECT
        drg_code, year,
        sum(total_discharges) AS discharges,
        (2 * sum((100 * avg_covered_charges)::HUGEINT * total_discharges) + discharges)
            // (2 * discharges) AS cents
    FROM clean_costs
    WHERE drg_code IS NOT NULL AND year IS NOT NULL AND total_discharges > 0
    GROUP BY drg_code, year
)
SELECT
    this.drg_code, this.year, this.discharges,
    this.cents / 100 AS weighted_charges,
    earlier.cents / 100 AS previous_charges,
    round(10000 * (this.cents - earlier.cents) / earlier.cents) / 100 AS growth_pct
FROM years this
LEFT JOIN years earlier ON earlier.drg_code = this.drg_code AND earlier.year = this.year::BIGINT - 1
