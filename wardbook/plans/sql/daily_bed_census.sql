WITH nights AS (
    SELECT hospital_id, admit_date + unnest(range(leaves - admit_date))::INTEGER AS census_date
    FROM (
        SELECT *, least(discharge_date, max(admit_date) OVER () + 1) AS leaves FROM clean_admissions
    )
    WHERE discharge_date IS NOT NULL
)
SELECT
    hospital_id, census_date,
    count(*) AS occupied_beds,
    if(bed_count > 0, round(10000 * count(*) / bed_count) / 100, NULL) AS occupancy_pct
FROM nights JOIN hospitals USING (hospital_id)
GROUP BY hospital_id, census_date, bed_count
