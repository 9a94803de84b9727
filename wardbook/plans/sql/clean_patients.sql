SELECT
    p.* EXCLUDE (loaded_at) REPLACE (
        upper(gender) AS gender, r.titled AS race, i.titled AS insurance_type, upper(state) AS state
    ),
    ['Pediatric', 'Adult', 'Middle-Aged', 'Senior', 'Elderly'][
        1 + len([edge FOR edge IN [18, 45, 65, 75] IF age >= edge])
    ] AS age_group,
    age >= 65 AS medicare_eligible,
    loaded_at
FROM patients p
LEFT JOIN title_cased r ON r.raw = p.race
LEFT JOIN title_cased i ON i.raw = p.insurance_type
WHERE age >= 0 AND age <= 120
