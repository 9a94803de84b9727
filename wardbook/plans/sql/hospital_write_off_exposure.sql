WITH sources AS (
    SELECT
        hospital_id, year, state, drg_code,
        sum(total_discharges) AS volume,
        sum(cost_payment_gap::DECIMAL(26, 2) * total_discharges) AS amount
    FROM clean_costs JOIN clean_hospitals USING (hospital_id)
    WHERE COLUMNS('^(year|cost_payment_gap|total_discharges)$') IS NOT NULL
    GROUP BY ALL
)
SELECT
    hospital_id, year, state,
    sum(volume) AS discharges,
    sum(amount) AS total_write_off,
    first(drg_code ORDER BY amount DESC, drg_code) FILTER (drg_code IS NOT NULL) AS top_drg_code,
    rank() OVER (PARTITION BY state, year ORDER BY sum(amount) DESC) AS state_rank
FROM sources
GROUP BY hospital_id, year, state
